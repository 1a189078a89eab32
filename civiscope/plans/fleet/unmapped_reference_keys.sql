WITH used AS (
    SELECT kind, ref_id, count(*) AS messages, epoch_ms(epoch_ms(max(arrived_at))) AS last_arrival
    FROM (
        SELECT 'route' AS kind, route_id AS ref_id, arrived_at FROM bus_gps
        UNION ALL SELECT 'zone', zone_id, arrived_at FROM air_quality
        UNION ALL SELECT 'zone', zone_id, arrived_at FROM traffic_signals
    ) GROUP BY ALL
), listed AS (
    SELECT 'route' AS kind, route_id AS ref_id, replaced_lines + 1 AS lines FROM _clean_schedule
    UNION ALL
    SELECT 'zone', zone_id, count(*) FROM zone_profile GROUP BY zone_id
)
SELECT kind, ref_id, if(lines IS NULL, 'UNMAPPED', 'UNUSED') AS problem,
       coalesce(messages, 0) AS messages, coalesce(lines, 0) AS listed_lines, last_arrival
FROM used FULL JOIN listed USING (kind, ref_id)
WHERE ref_id <> '' AND (used.messages IS NULL OR lines IS NULL)
