-- What the four feeds have in common.
SELECT *, epoch_ms(arrived_at) AS arrived_ms, epoch_ms(epoch_ms(arrived_at)) AS arrival
FROM (
    SELECT 'bus_gps' AS stream, bus_id AS device, arrived_at, event_ms,
           msg_id IN (SELECT msg_id FROM _valid_fixes) AS is_valid
    FROM bus_gps
    UNION ALL
    SELECT 'meter_readings', meter_id, arrived_at, event_ms,
           msg_id IN (SELECT msg_id FROM _valid_meters)
    FROM meter_readings
    UNION ALL
    SELECT 'air_quality', sensor_id, arrived_at, event_ms,
           msg_id IN (SELECT msg_id FROM _valid_air)
    FROM air_quality
    UNION ALL
    SELECT 'traffic_signals', junction_id, arrived_at, event_ms,
           msg_id IN (SELECT msg_id FROM _valid_traffic)
    FROM traffic_signals
)
