-- For each time of a breach, the sensor's latest breach at its deadline.
SELECT asked.event_ms AS asked_ms, latest.*
FROM (SELECT DISTINCT sensor_id, event_ms FROM _valid_air WHERE aqi > 300) AS asked
JOIN _valid_air AS latest ON latest.sensor_id = asked.sensor_id AND latest.aqi > 300
 AND latest.event_ms BETWEEN asked.event_ms AND asked.event_ms + 130000
QUALIFY row_number() OVER (PARTITION BY asked.sensor_id, asked.event_ms
                           ORDER BY latest.event_ms DESC, latest.msg_id DESC) = 1
