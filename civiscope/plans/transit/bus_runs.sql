WITH marked AS (
    SELECT *, coalesce(step_ms <= 600000 AND route_id = prior.route_id, false) AS continues,
           count_if(NOT continues) OVER (PARTITION BY bus_id ORDER BY event_ms) AS run
    FROM _bus_steps
)
SELECT bus_id, min(event_ms) AS start_ms, route_id, max(event_ms) AS end_ms, count(*) AS fixes,
       coalesce(sum(step_m) FILTER (continues AND step_kmh <= 120), 0) AS distance_m,
       count(*) FILTER (continues AND step_kmh > 120) AS skipped_steps,
       max(speed_kmh) AS max_speed_kmh,
       avg(occupancy_pct) FILTER (occupancy_pct BETWEEN 0 AND 100) AS avg_occupancy
FROM marked GROUP BY bus_id, route_id, run
