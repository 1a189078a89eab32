WITH RECURSIVE links AS MATERIALIZED (
    SELECT minute_start, route_a AS route_id, bus_a, bus_b FROM _near_buses WHERE route_a = route_b
), reach AS (
    SELECT * FROM links
    UNION
    SELECT reach.minute_start, reach.route_id, reach.bus_a, links.bus_b
    FROM reach JOIN links ON links.minute_start = reach.minute_start AND links.bus_a = reach.bus_b
)
SELECT minute_start, bus_a AS bus_id, route_id, min(bus_b) AS platoon_id,
       count(*)::INT AS platoon_size
FROM reach GROUP BY ALL HAVING count(*) >= 3
