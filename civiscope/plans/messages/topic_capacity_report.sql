WITH minutes AS (
    SELECT topic, date_trunc('minute', epoch_ms(epoch_ms(arrived_at))) AS minute, count(*) AS sent,
           sum(coalesce(strlen(payload), 0)) AS bytes, max(coalesce(strlen(payload), 0)) AS most
    FROM raw_messages
    GROUP BY ALL
), topics AS (
    SELECT topic, sum(sent)::BIGINT AS messages, sum(bytes)::BIGINT AS payload_bytes,
           max(most)::INT AS largest_payload_bytes, max(sent) AS peak_per_minute,
           first(minute ORDER BY sent DESC, minute) AS peak_minute,
           date_diff('minute', min(minute), max(minute)) + 1 AS span
    FROM minutes
    GROUP BY topic
)
SELECT topic, messages, payload_bytes, largest_payload_bytes, messages / span AS mean_per_minute,
       peak_per_minute, peak_minute,
       payload_bytes / span * 1440 * CASE topic WHEN 'bus_gps' THEN 1
                                                WHEN 'traffic_signals' THEN 7
                                                WHEN 'air_quality' THEN 90
                                                WHEN 'smart_meters' THEN 365 END AS retained_bytes
FROM topics
