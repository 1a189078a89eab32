WITH others AS (
    SELECT fix.*, other.bus_id AS other_bus_id
    FROM _valid_fixes AS fix
    JOIN (SELECT DISTINCT route_id, bus_id FROM _valid_fixes) AS other
      ON other.route_id = fix.route_id AND other.bus_id <> fix.bus_id
)
SELECT a.msg_id, other_bus_id, a.route_id, a.bus_id, b.msg_id AS other_msg_id,
       least(a.bus_id, b.bus_id) || '_' || greatest(a.bus_id, b.bus_id) AS pair_key,
       a.event_ms - b.event_ms AS age_ms,
       12742000 * asin(sqrt(least(1, sin(radians(b.lat - a.lat) / 2) ^ 2 + cos(radians(a.lat))
           * cos(radians(b.lat)) * sin(radians(b.lon - a.lon) / 2) ^ 2))) AS distance_m,
       distance_m < 200 AS is_near
FROM others AS a
ASOF JOIN _valid_fixes AS b
  ON b.route_id = a.route_id AND b.bus_id = a.other_bus_id AND a.msg_id > b.msg_id
WHERE abs(age_ms) <= 600000
