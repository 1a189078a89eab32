WITH RECURSIVE slow AS MATERIALIZED (
    SELECT [floor(lat * 1000)::INT, floor(lon * 1000)::INT] AS cell, count(*) AS fixes
    FROM _valid_fixes GROUP BY ALL HAVING count(*) >= 3 AND avg(if(speed_kmh < 20, 1, 0)) > 0.5
), links AS MATERIALIZED (
    SELECT a.cell, b.cell AS other
    FROM slow AS a
    JOIN slow AS b ON abs(a.cell[1] - b.cell[1]) <= 1 AND abs(a.cell[2] - b.cell[2]) <= 1
), reach AS (
    SELECT * FROM links
    UNION
    SELECT reach.cell, links.other FROM reach JOIN links ON links.cell = reach.other
)
SELECT own.cell[1] AS cell_y, own.cell[2] AS cell_x, own.fixes,
       min(other)[1] AS hotspot_y, min(other)[2] AS hotspot_x,
       count(*) AS hotspot_cells, sum(reached.fixes)::BIGINT AS hotspot_fixes
FROM reach
JOIN slow AS own ON own.cell = reach.cell
JOIN slow AS reached ON reached.cell = reach.other
GROUP BY ALL
