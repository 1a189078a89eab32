WITH air AS (
    SELECT zone_id, count(*) AS sensors, avg(aqi) AS avg_aqi
    FROM (SELECT DISTINCT ON (sensor_id) * FROM _valid_air ORDER BY event_ms DESC, msg_id DESC)
    GROUP BY ALL
), traffic AS (
    SELECT zone_id, count(*) AS junctions, max(avg_wait_sec) AS max_wait_sec
    FROM (SELECT DISTINCT ON (junction_id) * FROM _valid_traffic
          ORDER BY event_ms DESC, msg_id DESC)
    GROUP BY ALL
), alerts AS (
    SELECT msg_id, zone_id, event_ms, 'Junction ' || junction_id
               || ' has exceeded 180 seconds average wait for 3 consecutive cycles.' AS message
    FROM _gridlocks_by_arrival
    UNION
    SELECT msg_id, zone_id, event_ms,
           'Air quality emergency detected in ' || zone_id || ': AQI ' || aqi || '.'
    FROM _selected_breaches WHERE asked_ms + 130000 <= (SELECT max(event_ms) FROM _valid_air)
), tallies AS (
    SELECT zone_id, count(*) AS incidents, max(event_ms) AS last_incident_ms,
           first(message ORDER BY event_ms DESC, message) AS last_incident
    FROM alerts GROUP BY ALL
)
SELECT zone_id,
       (SELECT arg_max_null(zone_name, line_no) FROM zone_profile AS line
        WHERE line.zone_id = zones.zone_id) AS zone_name,
       coalesce(sensors, 0) AS sensors, avg_aqi, coalesce(junctions, 0) AS junctions, max_wait_sec,
       (SELECT max(opens) + INTERVAL 10 MINUTE FROM _advisory_windows AS advised
        WHERE advised.zone_id = zones.zone_id
          AND advised.zone_id IN (SELECT zone_id FROM zone_profile)) AS last_advisory_end,
       coalesce(incidents, 0) AS incidents, last_incident_ms, last_incident
FROM (SELECT zone_id FROM _valid_air UNION SELECT zone_id FROM _valid_traffic) AS zones
LEFT JOIN air USING (zone_id) LEFT JOIN traffic USING (zone_id) LEFT JOIN tallies USING (zone_id)
