SELECT junction_id, event_ms, zone_id, lag(event_ms, 2) OVER in_run AS first_ms,
       max(avg_wait_sec) OVER (in_run ROWS 2 PRECEDING) AS max_wait_sec,
       (row_number() OVER in_run // 3)::INT AS alert_no
FROM (
    SELECT *, count_if(avg_wait_sec <= 180) OVER (PARTITION BY junction_id ORDER BY event_ms) AS run
    FROM _counted_traffic
)
WHERE avg_wait_sec > 180
WINDOW in_run AS (PARTITION BY junction_id, run ORDER BY event_ms)
QUALIFY row_number() OVER in_run % 3 = 0
