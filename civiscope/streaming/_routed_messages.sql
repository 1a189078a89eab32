-- Every log message with the reasons for refusing it, its destination and its key.
WITH identified AS (
    SELECT * FROM _parsed_messages
    LEFT JOIN (VALUES ('bus_gps', 'bus_id', 'route_id'), ('smart_meters', 'meter_id', 'ward_id'),
                      ('air_quality', 'sensor_id', 'zone'),
                      ('traffic_signals', 'junction_id', 'zone')
              ) AS feeds(topic, device, area) USING (topic)
), checked AS (
    SELECT *, CASE WHEN device IS NULL THEN NULL WHEN doc IS NULL THEN 'Malformed JSON'
    ELSE nullif(concat_ws('; ',
        if(texts[device] <> '', NULL, 'Missing ' || device),
        if(texts[area] <> '', NULL, 'Missing ' || area),
        if(texts['timestamp'] IS NULL, 'Missing timestamp', NULL),
        if(topic <> 'bus_gps' OR numbers['lat'] BETWEEN -90 AND 90, NULL,
           'Latitude ' || coalesce(texts['lat'], 'None') || ' out of bounds [-90.0, 90.0]'),
        if(topic <> 'bus_gps' OR numbers['lon'] BETWEEN -180 AND 180, NULL,
           'Longitude ' || coalesce(texts['lon'], 'None') || ' out of bounds [-180.0, 180.0]'),
        if(topic <> 'bus_gps' OR numbers['speed_kmh'] BETWEEN 0 AND 120, NULL,
           'Speed ' || coalesce(texts['speed_kmh'], 'None') || ' km/h is impossible'),
        CASE WHEN topic <> 'smart_meters' OR maybe_quoted['kwh_reading'] >= 0 THEN NULL
             WHEN maybe_quoted['kwh_reading'] IS NULL THEN 'kWh reading is missing'
             ELSE 'kWh reading ' || texts['kwh_reading'] || ' cannot be negative' END,
        if(topic <> 'smart_meters' OR numbers['voltage'] BETWEEN 180 AND 260, NULL,
           'Voltage ' || coalesce(texts['voltage'], 'None') || ' is out of bounds [180, 260]'),
        if(topic <> 'smart_meters' OR numbers['power_factor'] BETWEEN 0 AND 1, NULL,
           'Power factor ' || coalesce(texts['power_factor'], 'None')
               || ' is out of bounds [0, 1]'),
        CASE WHEN topic <> 'air_quality' OR trunc(maybe_quoted['aqi']) BETWEEN 0 AND 500 THEN NULL
             WHEN texts['aqi'] IS NULL THEN 'AQI reading is null/missing due to sensor timeout'
             ELSE 'AQI reading ' || texts['aqi'] || ' is out of range [0, 500]' END,
        CASE WHEN topic <> 'traffic_signals' OR maybe_quoted['avg_wait_sec'] >= 0 THEN NULL
             WHEN maybe_quoted['avg_wait_sec'] IS NULL THEN 'Missing avg_wait_sec'
             ELSE 'avg_wait_sec cannot be negative' END), '') END AS error_reason
    FROM identified
)
SELECT msg_id, topic, if(error_reason IS NULL, topic, 'dlq') AS destination,
       CASE WHEN device IS NULL THEN msg_key
            WHEN topic = 'bus_gps' AND error_reason IS NULL THEN texts['route_id']
            ELSE texts[device] END AS out_key,
       error_reason
FROM checked
