WITH counts AS (
    SELECT category, count(*) AS error_count, min(msg_id) AS first_seen
    FROM _described_letters GROUP BY ALL
)
SELECT category, error_count,
       round_even(10000 * error_count / sum(error_count) OVER (), 0) / 100 AS percentage,
       (row_number() OVER (ORDER BY error_count DESC, first_seen))::INT AS position
FROM counts
