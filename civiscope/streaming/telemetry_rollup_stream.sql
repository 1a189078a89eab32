WITH reports AS (
    SELECT 'bus_gps' AS stream, bus_id AS device_id, event_time, msg_id,
           MAP {'speed_kmh': speed_kmh,
                'occupancy_pct': if(occupancy_pct <= 100, occupancy_pct, NULL)} AS measures
    FROM _valid_fixes
    UNION ALL
    SELECT 'meter_readings', meter_id, event_time, msg_id,
           MAP {'kwh_reading': kwh_reading, 'voltage': voltage, 'power_factor': power_factor}
    FROM _valid_meters
    UNION ALL
    SELECT 'air_quality', sensor_id, event_time, msg_id,
           MAP {'pm25': pm25, 'pm10': pm10, 'no2': no2, 'aqi': aqi}
    FROM _valid_air
    UNION ALL
    SELECT 'traffic_signals', junction_id, event_time, msg_id,
           MAP {'vehicle_count': vehicle_count, 'avg_wait_sec': avg_wait_sec}
    FROM _valid_traffic
), counted AS (
    SELECT * FROM reports
    QUALIFY msg_id = max(msg_id) OVER (PARTITION BY stream, device_id, event_time)
), samples AS (
    SELECT *, unnest(map_keys(measures)) AS measure, unnest(map_values(measures)) AS value
    FROM counted
)
SELECT stream, device_id, measure, grain, date_trunc(grain, event_time)::TIMESTAMP AS period_start,
       count(*) AS samples, min(value) AS min_value, max(value) AS max_value,
       avg(value) AS mean_value, arg_max(value, event_time) AS last_value
FROM samples, (VALUES ('hour'), ('day'), ('month')) AS grains(grain)
WHERE isfinite(value) AND value >= 0
GROUP BY ALL
