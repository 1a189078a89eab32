SELECT *, max(event_ms) FILTER (verdict = 'PASSED')
              OVER (PARTITION BY topic ORDER BY msg_id) AS topic_clock_ms
FROM (
    SELECT msg_id, topic, msg_key, integers['timestamp'] AS event_ms,
           CASE WHEN event_ms IS NULL THEN 'UNTIMED'
                WHEN event_ms > epoch_ms(arrived_at) + 300000 THEN 'FUTURE'
                WHEN event_ms < epoch_ms(arrived_at) - 365 * 86400000::BIGINT THEN 'ANCIENT'
                ELSE 'PASSED' END AS verdict
    FROM _parsed_messages
    WHERE topic IN ('bus_gps', 'smart_meters', 'air_quality', 'traffic_signals')
)
