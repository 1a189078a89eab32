-- Valid readings with the energy used since the meter's previous one.
SELECT *, kwh_reading - lag(kwh_reading) OVER in_order AS rise,
       if(rise > 0 AND event_ms - lag(event_ms) OVER in_order <= 172800000, rise, 0) AS usage_kwh,
       round(usage_kwh * 1000)::BIGINT AS usage_wh
FROM _valid_meters
WINDOW in_order AS (PARTITION BY meter_id ORDER BY event_ms, msg_id)
