WITH marked AS (
    SELECT *, sum(if(prior.speed_kmh < 3 AND route_id = prior.route_id AND step_ms <= 120000, 0, 1))
              OVER (PARTITION BY bus_id ORDER BY event_ms) AS dwell
    FROM _bus_steps WHERE speed_kmh < 3
)
SELECT bus_id, min(event_ms) AS start_ms, max(event_ms) AS end_ms, route_id, count(*) AS fixes,
       median(lat) AS lat, median(lon) AS lon
FROM marked GROUP BY bus_id, route_id, dwell HAVING end_ms - start_ms >= 120000
