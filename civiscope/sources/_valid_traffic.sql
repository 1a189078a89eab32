-- Signal reports with both ids, a time and a plausible wait.
SELECT *, epoch_ms(event_ms) AS event_time
FROM traffic_signals
WHERE junction_id <> '' AND zone_id <> '' AND event_ms IS NOT NULL AND avg_wait_sec >= 0
