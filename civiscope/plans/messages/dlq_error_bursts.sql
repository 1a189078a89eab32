WITH hours AS (
    SELECT coalesce(doc ->> 'source_topic', 'unknown') AS source_topic,
           date_trunc('hour', arrival) AS hour_start, count(DISTINCT msg_id) AS letters,
           count(DISTINCT msg_key) FILTER (msg_key <> '') AS devices
    FROM _parsed_letters GROUP BY ALL
)
SELECT source_topic, hour_start, letters,
       (sum(letters) OVER (PARTITION BY source_topic ORDER BY hour_start
                           RANGE INTERVAL 24 HOUR PRECEDING) - letters)::BIGINT AS prior_letters,
       devices
FROM hours QUALIFY letters >= 5 AND 8 * letters > prior_letters
