WITH months AS (
    SELECT meter_id, date_trunc('month', event_time)::DATE AS month_start,
           sum(usage_kwh) AS used_kwh,
           sum(usage_kwh * (power_factor = 0)::INT) AS unrated_kwh,
           sum(usage_kwh * (power_factor > 0)::INT) AS rated_kwh,
           sum(usage_kwh * if(power_factor > 0, sqrt(1 - power_factor ^ 2) / power_factor, 0))
               AS reactive_kvarh
    FROM _meter_usage
    GROUP BY ALL
)
SELECT * EXCLUDE (rated_kwh),
       rated_kwh / nullif(sqrt(rated_kwh ^ 2 + reactive_kvarh ^ 2), 0) AS power_factor,
       greatest(reactive_kvarh - rated_kwh * sqrt(1 - 0.81) / 0.9, 0) AS excess_kvarh
FROM months
