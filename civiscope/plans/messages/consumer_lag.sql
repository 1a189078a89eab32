WITH latest AS (
    SELECT *, handled_offset < max(handled_offset) OVER reader AS rewound
    FROM consumer_commits WHERE handled_offset IS NOT NULL
    WINDOW reader AS (PARTITION BY group_id, topic, log_partition)
    QUALIFY row_number() OVER (reader ORDER BY committed_at DESC, handled_offset DESC) = 1
)
SELECT group_id, topic, log_partition, handled_offset,
       epoch_ms(epoch_ms(committed_at)) AS committed_at, rewound,
       max(log_offset) + 1 AS high_watermark,
       max(if(log_offset < handled_offset, 0, log_offset - handled_offset)) AS lag,
       sum((log_offset > handled_offset)::INT)::BIGINT AS waiting_messages
FROM latest LEFT JOIN raw_messages USING (topic, log_partition)
GROUP BY ALL
