-- The dead letters that hold a JSON object, with their category and device.
SELECT *,
       CASE WHEN reason ILIKE '%null%' OR reason ILIKE '%missing%'
                THEN 'AQI Value Null/Sensor Timeout'
            WHEN reason ILIKE '%latitude%' OR reason ILIKE '%longitude%'
                THEN 'Geospatial Boundary Violation (GPS)'
            WHEN reason ILIKE '%speed%' THEN 'Impossible Speed Telemetry (GPS)'
            WHEN reason ILIKE '%kwh%' OR reason ILIKE '%negative%'
                THEN 'Negative Power Reading (Smart Meter)'
            WHEN reason ILIKE '%voltage%' THEN 'Voltage Spike/Out of Bounds (Smart Meter)'
            ELSE 'Other Validation Error' END AS category,
       coalesce(nullif(doc ->> '$.original_message.bus_id', ''),
                nullif(doc ->> '$.original_message.sensor_id', ''),
                nullif(doc ->> '$.original_message.meter_id', ''), 'Unknown') AS device_id
FROM _parsed_letters WHERE doc IS NOT NULL
