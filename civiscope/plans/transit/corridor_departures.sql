SELECT msg_id, bus_id, route_id, event_ms, lat, lon
FROM _valid_fixes
WHERE msg_id IN (
    SELECT msg_id FROM _fence_tests WHERE fence_kind = 'CORRIDOR'
    GROUP BY msg_id HAVING NOT bool_or(inside)
)
