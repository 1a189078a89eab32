WITH readings AS (
    SELECT *, CASE WHEN voltage < 207 THEN 'SAG' WHEN voltage > 253 THEN 'SWELL' END AS kind
    FROM meter_readings WHERE meter_id <> '' AND event_ms IS NOT NULL AND isfinite(voltage)
    QUALIFY msg_id = max(msg_id) OVER (PARTITION BY meter_id, event_ms)
), marked AS (
    SELECT *, kind = lag(kind) OVER in_order
              AND event_ms - lag(event_ms) OVER in_order <= 7200000 AS continues
    FROM readings WINDOW in_order AS (PARTITION BY meter_id ORDER BY event_ms)
), numbered AS (
    SELECT *, sum(if(continues, 0, 1)) OVER (PARTITION BY meter_id ORDER BY event_ms) AS episode
    FROM marked
)
SELECT meter_id, min(event_ms) AS start_ms, max(event_ms) AS end_ms, kind, count(*) AS readings,
       arg_max(voltage, abs(voltage - 230)) AS extreme_voltage,
       first(ward_id ORDER BY event_ms) AS ward_id
FROM numbered WHERE kind IS NOT NULL GROUP BY meter_id, episode, kind
