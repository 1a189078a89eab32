-- The last arrival for each bus and time, with the step from the fix before.
WITH fixes AS (
    SELECT * FROM _valid_fixes QUALIFY msg_id = max(msg_id) OVER (PARTITION BY bus_id, event_ms)
), paired AS (
    SELECT *, lag(fixes) OVER (PARTITION BY bus_id ORDER BY event_ms) AS prior FROM fixes
)
SELECT *, event_ms - prior.event_ms AS step_ms,
       12742000 * asin(sqrt(sin(radians(lat - prior.lat) / 2) ^ 2 + cos(radians(lat))
           * cos(radians(prior.lat)) * sin(radians(lon - prior.lon) / 2) ^ 2)) AS step_m,
       step_m / step_ms * 3600 AS step_kmh
FROM paired
