WITH gaps AS (
    SELECT *, event_ms - lag(event_ms) OVER (PARTITION BY junction_id ORDER BY event_ms) AS gap
    FROM _valid_traffic WHERE avg_wait_sec > 180
), numbered AS (
    SELECT *, sum(if(gap <= 600000, 0, 1))
               OVER (PARTITION BY junction_id ORDER BY event_ms) AS episode
    FROM gaps
)
SELECT junction_id, min(event_ms) AS start_ms, max(event_ms) AS end_ms, count(*) AS reports,
       max(avg_wait_sec) AS max_wait_sec,
       sum(if(vehicle_count > 0, vehicle_count, 0))::BIGINT AS vehicles
FROM numbered GROUP BY junction_id, episode
