-- Sliding ten-minute windows with a mean index above 150.
SELECT zone_id, date_trunc('minute', event_time) - to_minutes(back) AS opens,
       sum(aqi) AS total, count(*) AS readings
FROM _valid_air, range(10) AS slides(back)
GROUP BY ALL HAVING avg(aqi) > 150
