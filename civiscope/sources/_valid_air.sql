-- Air readings with both ids, a time and a plausible index.
SELECT *, epoch_ms(event_ms) AS event_time
FROM air_quality
WHERE sensor_id <> '' AND zone_id <> '' AND event_ms IS NOT NULL AND aqi BETWEEN 0 AND 500
