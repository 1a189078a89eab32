SELECT ward_id, usage_date, sum(wh)::BIGINT AS day_wh,
       first(hour_of_day ORDER BY wh DESC, hour_of_day)::INT AS peak_hour,
       max(wh)::BIGINT AS peak_wh, count(*)::INT AS hours_reported,
       sum(wh) / nullif(24 * max(wh), 0) AS load_factor
FROM (
    SELECT ward_id, event_time::DATE AS usage_date, hour(event_time) AS hour_of_day,
           sum(usage_wh) AS wh
    FROM _meter_usage GROUP BY ALL
) GROUP BY ALL
