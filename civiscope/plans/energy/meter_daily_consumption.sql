SELECT meter_id, event_time::DATE AS usage_date, last(ward_id ORDER BY event_ms, msg_id) AS ward_id,
       sum(usage_kwh) AS used_kwh, count(*) AS readings, count(*) FILTER (rise < 0) AS resets,
       last(kwh_reading ORDER BY event_ms, msg_id) AS closing_kwh
FROM _meter_usage GROUP BY meter_id, usage_date
