WITH gaps AS (
    SELECT ward_id, event_ms AS start_ms,
           lead(event_ms) OVER (PARTITION BY ward_id ORDER BY event_ms) AS end_ms
    FROM _valid_meters
    QUALIFY end_ms - start_ms > 7200000 AND end_ms - start_ms <= 86400000
)
SELECT ward_id, start_ms, end_ms,
       count(DISTINCT meter_id) FILTER (start_ms - event_ms BETWEEN 0 AND 3600000) AS meters_before,
       count(DISTINCT meter_id) FILTER (event_ms - end_ms BETWEEN 0 AND 3600000) AS meters_after
FROM gaps JOIN _valid_meters USING (ward_id)
GROUP BY ALL HAVING meters_before >= 2
