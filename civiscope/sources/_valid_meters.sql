-- Meter readings with both ids, a time and plausible measures.
SELECT *, epoch_ms(event_ms) AS event_time,
       time_bucket(INTERVAL 15 MINUTE, epoch_ms(event_ms)) AS window_start
FROM meter_readings
WHERE meter_id <> '' AND ward_id <> '' AND event_ms IS NOT NULL
  AND isfinite(kwh_reading) AND kwh_reading >= 0
  AND voltage BETWEEN 180 AND 260 AND power_factor BETWEEN 0 AND 1
