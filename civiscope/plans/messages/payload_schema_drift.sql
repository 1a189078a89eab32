WITH objects AS (
    SELECT *, count(*) OVER (PARTITION BY topic) AS total
    FROM _parsed_messages WHERE doc IS NOT NULL
)
SELECT topic, field.name AS field_name,
       CASE WHEN field.kind = 'VARCHAR' THEN 'string'
            WHEN field.kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            ELSE lower(field.kind) END AS json_type,
       count(*) AS messages, count(*) / max(total) AS share,
       epoch_ms(epoch_ms(min(arrived_at))) AS first_seen,
       epoch_ms(epoch_ms(max(arrived_at))) AS last_seen
FROM (SELECT topic, total, arrived_at, unnest(fields) AS field FROM objects)
GROUP BY ALL
