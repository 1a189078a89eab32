WITH readings AS (
    SELECT * FROM air_quality
    WHERE sensor_id <> '' AND event_ms IS NOT NULL
      AND isfinite(pm25) AND isfinite(pm10) AND isfinite(no2)
    QUALIFY msg_id = max(msg_id) OVER (PARTITION BY sensor_id, event_ms)
), numbered AS (
    SELECT *, event_ms = max(event_ms) OVER (PARTITION BY sensor_id) AS is_last,
           row_number() OVER (PARTITION BY sensor_id ORDER BY event_ms)
           - row_number() OVER (PARTITION BY sensor_id, pm25, pm10, no2 ORDER BY event_ms) AS run
    FROM readings
)
SELECT sensor_id, min(event_ms) AS start_ms, max(event_ms) AS end_ms, count(*) AS readings,
       pm25, pm10, no2, bool_or(is_last) AS ongoing
FROM numbered GROUP BY sensor_id, pm25, pm10, no2, run HAVING count(*) >= 6
