WITH timed AS (
    SELECT *, least(120000, coalesce(
        lead(event_ms) OVER (PARTITION BY bus_id ORDER BY event_ms, msg_id) - event_ms, 0)) AS lasts
    FROM _valid_fixes
)
SELECT route_id, hour(event_time)::INT AS hour_of_day,
       if(line_no IS NULL, 'UNKNOWN_ROUTE', route_name) AS route_name,
       sum(lasts)::BIGINT AS observed_ms, sum(lasts * occupancy_pct) / sum(lasts) AS avg_occupancy,
       sum(if(occupancy_pct >= 80, lasts, 0))::BIGINT AS crowded_ms
FROM timed LEFT JOIN _clean_schedule USING (route_id)
WHERE occupancy_pct BETWEEN 0 AND 100
GROUP BY ALL HAVING sum(lasts) > 0
