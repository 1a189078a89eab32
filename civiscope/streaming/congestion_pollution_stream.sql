SELECT *
FROM (
    SELECT zone_id, time_bucket(INTERVAL 15 MINUTE, event_time) AS window_start,
           count(*) AS long_waits, max(avg_wait_sec) AS max_wait_sec
    FROM _valid_traffic WHERE avg_wait_sec > 180 GROUP BY ALL
) JOIN (
    SELECT zone_id, time_bucket(INTERVAL 15 MINUTE, event_time) AS window_start,
           count(*) AS readings, avg(aqi) AS avg_aqi
    FROM _valid_air GROUP BY ALL
) USING (zone_id, window_start)
WHERE avg_aqi > 150
