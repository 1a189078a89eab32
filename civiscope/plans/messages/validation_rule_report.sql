WITH checks(topic, device, field, kind, low, high) AS (
    VALUES ('bus_gps', 'bus_id', 'bus_id', 'id', NULL, NULL),
           ('bus_gps', 'bus_id', 'route_id', 'id', NULL, NULL),
           ('bus_gps', 'bus_id', 'lat', 'number', -90, 90),
           ('bus_gps', 'bus_id', 'lon', 'number', -180, 180),
           ('bus_gps', 'bus_id', 'speed_kmh', 'number', 0, 120),
           ('smart_meters', 'meter_id', 'meter_id', 'id', NULL, NULL),
           ('smart_meters', 'meter_id', 'ward_id', 'id', NULL, NULL),
           ('smart_meters', 'meter_id', 'kwh_reading', 'amount', 0, NULL),
           ('smart_meters', 'meter_id', 'voltage', 'number', 180, 260),
           ('smart_meters', 'meter_id', 'power_factor', 'number', 0, 1),
           ('air_quality', 'sensor_id', 'sensor_id', 'id', NULL, NULL),
           ('air_quality', 'sensor_id', 'zone', 'id', NULL, NULL),
           ('air_quality', 'sensor_id', 'aqi', 'index', 0, 500),
           ('traffic_signals', 'junction_id', 'junction_id', 'id', NULL, NULL),
           ('traffic_signals', 'junction_id', 'zone', 'id', NULL, NULL),
           ('traffic_signals', 'junction_id', 'avg_wait_sec', 'amount', 0, NULL)
), all_checks AS (
    SELECT * FROM checks
    UNION BY NAME
    SELECT topic, device, unnest(['payload', 'timestamp']) AS field FROM checks
), judged AS (
    SELECT topic, field, msg_id, nullif(texts[device], '') AS device_id, NOT coalesce(CASE
               WHEN field = 'payload' THEN doc IS NOT NULL
               WHEN doc IS NULL THEN true
               WHEN field = 'timestamp' THEN texts[field] IS NOT NULL
               WHEN kind = 'id' THEN texts[field] <> ''
               WHEN kind = 'number' THEN numbers[field] BETWEEN low AND high
               WHEN kind = 'amount' THEN maybe_quoted[field] >= low
               WHEN kind = 'index' THEN trunc(maybe_quoted[field]) BETWEEN low AND high
           END, false) AS fails,
           count_if(fails) OVER (PARTITION BY msg_id) AS faults
    FROM _parsed_messages JOIN all_checks USING (topic)
)
SELECT topic, field, count(*) FILTER (fails) AS messages,
       count(*) FILTER (fails AND faults = 1) AS sole_cause,
       count(DISTINCT device_id) FILTER (fails) AS devices, avg(fails::INT) AS share
FROM judged
GROUP BY topic, field
HAVING messages > 0
