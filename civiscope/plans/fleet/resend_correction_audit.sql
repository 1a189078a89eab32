WITH versions AS (
    SELECT 'bus_gps' AS stream, bus_id AS device_id, event_ms, arrived_at,
           ['route_id', 'lat', 'lon', 'speed_kmh', 'occupancy_pct'] AS fields,
           [route_id, lat::TEXT, lon::TEXT, speed_kmh::TEXT, occupancy_pct::TEXT] AS sent
    FROM bus_gps
    UNION ALL
    SELECT 'meter_readings', meter_id, event_ms, arrived_at,
           ['ward_id', 'kwh_reading', 'voltage', 'power_factor'],
           [ward_id, kwh_reading::TEXT, voltage::TEXT, power_factor::TEXT]
    FROM meter_readings
    UNION ALL
    SELECT 'air_quality', sensor_id, event_ms, arrived_at,
           ['zone_id', 'pm25', 'pm10', 'no2', 'aqi'],
           [zone_id, pm25::TEXT, pm10::TEXT, no2::TEXT, aqi::TEXT]
    FROM air_quality
    UNION ALL
    SELECT 'traffic_signals', junction_id, event_ms, arrived_at,
           ['zone_id', 'vehicle_count', 'avg_wait_sec', 'signal_phase'],
           [zone_id, vehicle_count::TEXT, avg_wait_sec::TEXT, signal_phase]
    FROM traffic_signals
), resent AS (
    SELECT stream, field, count(DISTINCT [spelling]) > 1 AS is_corrected,
           epoch_ms(max(arrived_at)) - epoch_ms(min(arrived_at)) AS delay_ms
    FROM (SELECT *, unnest(fields) AS field, unnest(sent) AS spelling FROM versions)
    WHERE device_id <> '' AND event_ms IS NOT NULL
    GROUP BY stream, field, device_id, event_ms
    HAVING count(*) > 1
)
SELECT stream, field, count(*) AS resent_events, count(*) FILTER (is_corrected) AS corrected_events,
       max(delay_ms) FILTER (is_corrected) AS longest_delay_ms
FROM resent
GROUP BY ALL
