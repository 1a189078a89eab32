WITH totals AS (
    SELECT date_trunc('month', event_time)::DATE AS month_start, ward_id,
           sum(usage_kwh) AS used_kwh, count(DISTINCT meter_id) AS meters,
           avg(power_factor) AS avg_power_factor, max(voltage) AS peak_voltage
    FROM _meter_usage GROUP BY month_start, ROLLUP (ward_id)
)
SELECT totals.* REPLACE (coalesce(totals.ward_id, '') AS ward_id),
       totals.used_kwh / nullif(city.used_kwh, 0) AS city_share
FROM totals JOIN totals AS city ON city.month_start = totals.month_start AND city.ward_id IS NULL
