WITH windows AS (
    SELECT strings['zone'] AS zone_id,
           date_trunc('minute', epoch_ms(integers['timestamp'])) - to_minutes(back) AS opens,
           sum(integers['aqi']) AS total, count(*) AS readings
    FROM _parsed_messages, range(10) AS slides(back)
    WHERE topic = 'air_quality' AND strings['sensor_id'] <> '' AND strings['zone'] <> ''
      AND integers['timestamp'] IS NOT NULL AND integers['aqi'] BETWEEN 0 AND 500
    GROUP BY ALL
)
SELECT line_no, zone_id, zone_name, population, number_schools,
       round(100 * total / readings) / 100 AS rolling_avg_aqi,
       opens::VARCHAR AS window_start, (opens + INTERVAL 10 MINUTE)::VARCHAR AS window_end
FROM windows JOIN zone_profile USING (zone_id)
WHERE total / readings > 150
