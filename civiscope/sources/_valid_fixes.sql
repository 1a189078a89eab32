-- Bus positions with both ids, a time and plausible measures.
SELECT *, epoch_ms(event_ms) AS event_time
FROM bus_gps
WHERE bus_id <> '' AND route_id <> '' AND event_ms IS NOT NULL
  AND lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180 AND speed_kmh BETWEEN 0 AND 120
