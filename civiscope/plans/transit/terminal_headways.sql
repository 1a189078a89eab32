WITH arrivals AS (
    SELECT * FROM _terminal_fixes
    WINDOW per_bus AS (PARTITION BY route_id, bus_id ORDER BY event_ms, msg_id)
    QUALIFY at_terminal AND NOT lag(at_terminal) OVER per_bus
        AND event_ms - lag(event_ms) OVER per_bus <= 600000
)
SELECT msg_id, route_id, bus_id, event_ms, event_ms - lag(event_ms) OVER per_day AS headway_ms,
       lag(bus_id) OVER per_day AS previous_bus_id
FROM arrivals
WINDOW per_day AS (PARTITION BY route_id, event_time::DATE ORDER BY event_ms, msg_id)
