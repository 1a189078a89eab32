WITH days AS (
    SELECT meter_id, event_time::DATE AS usage_date, sum(usage_wh)::BIGINT AS day_wh
    FROM _meter_usage GROUP BY ALL HAVING count(DISTINCT hour(event_time)) >= 20
), usual AS (
    SELECT meter_id, median(day_wh) AS median_wh FROM days GROUP BY ALL HAVING count(*) >= 3
)
SELECT *, if(day_wh > median_wh, 'HIGH', 'LOW') AS kind
FROM days JOIN usual USING (meter_id)
WHERE day_wh > 2 * median_wh OR day_wh < median_wh / 2
