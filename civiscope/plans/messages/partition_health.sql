WITH marked AS (
    SELECT *, count(msg_key) OVER (PARTITION BY topic, log_partition, msg_key) AS key_messages,
           log_offset - lag(log_offset)
               OVER (PARTITION BY topic, log_partition ORDER BY log_offset) AS step
    FROM raw_messages
)
SELECT topic, log_partition, count(*) AS messages, min(log_offset) AS first_offset,
       max(log_offset) AS last_offset,
       max(log_offset) - min(log_offset) + 1 - count(DISTINCT log_offset) AS missing_offsets,
       count(*) FILTER (step > 1) AS gaps, greatest(max(step) - 1, 0) AS longest_gap,
       first(msg_key ORDER BY key_messages DESC, msg_key) AS top_key,
       nullif(max(key_messages), 0) / count(*) AS top_key_share
FROM marked GROUP BY ALL
