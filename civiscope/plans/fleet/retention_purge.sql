WITH arrivals AS (
    SELECT stream, arrival FROM _device_messages
    UNION ALL
    SELECT 'dead_letters', arrival FROM _parsed_letters
), judged AS (
    SELECT *, arrival >= max(arrival) OVER () - to_days(CASE stream
        WHEN 'bus_gps' THEN 1 WHEN 'traffic_signals' THEN 7 WHEN 'dead_letters' THEN 14
        WHEN 'air_quality' THEN 90 ELSE 365 END) AS kept
    FROM arrivals
)
SELECT stream, arrival::DATE AS arrival_date, count(*) FILTER (kept) AS kept_rows,
       count(*) FILTER (NOT kept) AS purged_rows
FROM judged GROUP BY ALL
