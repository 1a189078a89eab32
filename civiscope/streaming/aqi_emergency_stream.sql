SELECT DISTINCT msg_id, 'AQI_EMERGENCY' AS alert_type, 'CRITICAL' AS severity, event_ms,
       zone_id || ' / ' || sensor_id AS location,
       'Air quality emergency detected in ' || zone_id || ': AQI ' || aqi || '.' AS message
FROM _selected_breaches
WHERE asked_ms + 130000 <= (SELECT max(event_ms) FROM _valid_air)
