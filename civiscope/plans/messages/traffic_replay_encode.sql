SELECT msg_id, junction_id AS msg_key,
       row_number() OVER (PARTITION BY junction_id ORDER BY msg_id) AS sequence_no,
       json_object('junction_id', junction_id, 'zone', zone_id, 'vehicle_count', vehicle_count,
                   'avg_wait_sec', avg_wait_sec, 'signal_phase', signal_phase,
                   'timestamp', event_ms)::VARCHAR AS payload
FROM _valid_traffic
