SELECT route_id, bus_id, msg_id, event_ms, lat, lon, speed_kmh, occupancy_pct,
       max(event_ms) OVER (PARTITION BY route_id) - event_ms > 600000 AS is_stale
FROM _valid_fixes
WHERE msg_id IN (SELECT max(msg_id) FROM _valid_fixes GROUP BY route_id, bus_id)
