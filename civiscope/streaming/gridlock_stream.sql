SELECT msg_id, 'TRAFFIC_GRIDLOCK' AS alert_type, 'CRITICAL' AS severity, event_ms,
       'Junction ' || junction_id || ' (' || zone_id || ')' AS location,
       'Junction ' || junction_id
           || ' has exceeded 180 seconds average wait for 3 consecutive cycles.' AS message
FROM _gridlocks_by_arrival
