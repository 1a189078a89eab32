SELECT stream, device_id, count(*) AS messages, count(*) FILTER (NOT is_valid) AS invalid,
       count(event_ms) - count(DISTINCT event_ms) AS repeats, max(arrival) AS last_arrival,
       max(gap) AS longest_gap_ms
FROM (
    SELECT *, coalesce(device, '') AS device_id,
           arrived_ms - lag(arrived_ms)
               OVER (PARTITION BY stream, device_id ORDER BY arrived_ms) AS gap
    FROM _device_messages
) GROUP BY ALL
