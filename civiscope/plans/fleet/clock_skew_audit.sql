SELECT stream, arrival::DATE AS arrival_date, count(*) AS messages,
       count(*) - count(skew) AS untimed,
       count(*) FILTER (skew > 300000) AS future, count(*) FILTER (skew < -31536000000) AS ancient,
       max(skew) AS max_skew_ms,
       count(DISTINCT device) FILTER (device <> '' AND skew NOT BETWEEN -31536000000 AND 300000)
           AS skewed_devices
FROM (SELECT *, event_ms - arrived_ms AS skew FROM _device_messages) GROUP BY ALL
