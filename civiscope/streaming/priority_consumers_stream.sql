WITH numbered AS (
    SELECT log_partition, log_offset,
           row_number() OVER (PARTITION BY log_partition ORDER BY log_offset) AS position,
           max(log_offset) OVER (PARTITION BY log_partition) - log_offset AS lag
    FROM raw_messages WHERE topic = 'traffic_signals'
)
SELECT 'high' AS consumer_group, * FROM numbered WHERE position % 100 = 0
UNION ALL
SELECT 'standard', * FROM numbered WHERE position % 5 = 0
