SELECT t.msg_id, junction_id, t.zone_id, t.event_ms, a.msg_id AS air_msg_id, sensor_id, aqi,
       if(isfinite(no2), no2, NULL) AS no2, t.event_ms - a.event_ms AS age_ms
FROM _valid_traffic AS t
LEFT JOIN _valid_air AS a
  ON a.zone_id = t.zone_id AND a.event_ms BETWEEN t.event_ms - 1800000 AND t.event_ms
WHERE avg_wait_sec > 180
QUALIFY row_number() OVER (PARTITION BY t.msg_id ORDER BY a.event_ms DESC, a.msg_id DESC) = 1
