WITH alerts AS (
    SELECT sensor_id, event_ms, zone_id, arrived_at, min(asked_ms) + 120000 AS due_ms
    FROM _selected_breaches
    GROUP BY ALL
), timed AS (
    SELECT *, (SELECT min(tick.arrived_at) FROM _valid_air AS tick
               WHERE tick.event_ms >= due_ms + 10000) AS passed_at
    FROM alerts
)
SELECT sensor_id, event_ms, zone_id, due_ms,
       if(passed_at IS NULL, NULL, greatest(passed_at, arrived_at)) AS raised_at,
       epoch_ms(raised_at) - due_ms AS overdue_ms,
       CASE WHEN passed_at >= arrived_at THEN 'CLOCK'
            WHEN passed_at < arrived_at THEN 'BREACH' END AS waited_for
FROM timed
