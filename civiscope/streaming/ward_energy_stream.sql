WITH readings AS (
    SELECT strings['ward_id'] AS ward_id, epoch_ms(integers['timestamp']) AS event_time, numbers
    FROM _parsed_messages
    WHERE topic = 'smart_meters' AND strings['meter_id'] <> '' AND strings['ward_id'] <> ''
      AND integers['timestamp'] IS NOT NULL AND numbers['kwh_reading'] >= 0
      AND numbers['voltage'] BETWEEN 180 AND 260 AND numbers['power_factor'] BETWEEN 0 AND 1
)
SELECT ward_id, time_bucket(INTERVAL 15 MINUTE, event_time) AS window_start,
       window_start + INTERVAL 15 MINUTE AS window_end,
       sum(numbers['kwh_reading']) AS total_kwh, avg(numbers['power_factor']) AS avg_power_factor,
       max(numbers['voltage']) AS peak_voltage, window_start::DATE AS summary_date
FROM readings
GROUP BY ward_id, window_start
HAVING window_end <= (SELECT max(event_time) FROM readings) - INTERVAL 45 MINUTE
