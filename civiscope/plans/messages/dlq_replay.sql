WITH originals AS (
    SELECT DISTINCT msg_id, doc -> 'original_message' AS m,
           if(json_type(m) = 'OBJECT' AND (doc ->> 'source_topic')
              IN ('bus_gps', 'smart_meters', 'air_quality', 'traffic_signals'),
              doc ->> 'source_topic', NULL) AS source_topic
    FROM _parsed_letters
), typed AS (
    -- A quoted number keeps its quotes as JSON text, and so fails the cast.
    SELECT *, map_from_entries([(name, try_cast(json_extract(m, '/' || name)::VARCHAR AS DOUBLE))
                                FOR name IN json_keys(m)]) AS numbers
    FROM originals
), repaired AS (
    SELECT *, if(source_topic = 'air_quality' AND (m ->> 'aqi') IS NULL
                 AND numbers['pm25'] + numbers['pm10'] + numbers['no2'] IS NOT NULL,
                 trunc(greatest(numbers['pm25'] * 2.1, numbers['pm10'] * 1.2,
                                numbers['no2'] * 1.5)),
                 NULL)::BIGINT AS repaired_aqi
    FROM typed
)
SELECT msg_id, source_topic,
       CASE WHEN source_topic IS NULL THEN 'UNREADABLE'
            WHEN (m ->> 'timestamp') IS NOT NULL AND CASE source_topic
                WHEN 'bus_gps' THEN (m ->> 'bus_id') <> '' AND (m ->> 'route_id') <> ''
                    AND abs(numbers['lat']) <= 90 AND abs(numbers['lon']) <= 180
                    AND numbers['speed_kmh'] BETWEEN 0 AND 120
                WHEN 'smart_meters' THEN (m ->> 'meter_id') <> '' AND (m ->> 'ward_id') <> ''
                    AND try_cast(m ->> 'kwh_reading' AS DOUBLE) >= 0
                    AND numbers['voltage'] BETWEEN 180 AND 260
                    AND numbers['power_factor'] BETWEEN 0 AND 1
                WHEN 'air_quality' THEN (m ->> 'sensor_id') <> '' AND (m ->> 'zone') <> ''
                    AND coalesce(repaired_aqi, trunc(try_cast(m ->> 'aqi' AS DOUBLE)))
                        BETWEEN 0 AND 500
                ELSE (m ->> 'junction_id') <> '' AND (m ->> 'zone') <> ''
                    AND try_cast(m ->> 'avg_wait_sec' AS DOUBLE) >= 0
            END THEN 'REPLAYED' ELSE 'REJECTED' END AS status,
       repaired_aqi
FROM repaired
