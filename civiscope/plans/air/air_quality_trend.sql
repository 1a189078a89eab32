WITH days AS (
    SELECT zone_id, event_time::DATE AS reading_date, count(*) AS readings,
           avg(pm25) FILTER (isfinite(pm25)) AS avg_pm25,
           avg(pm10) FILTER (isfinite(pm10)) AS avg_pm10,
           avg(no2) FILTER (isfinite(no2)) AS avg_no2, avg(aqi) AS avg_aqi,
           list_sort(list(aqi))[(95 * count(*) + 99) // 100] AS p95_aqi
    FROM _valid_air GROUP BY ALL
)
SELECT *, avg(avg_aqi) OVER past AS week_avg_aqi, (count(*) OVER past)::INT AS week_days
FROM days
WINDOW past AS (PARTITION BY zone_id ORDER BY reading_date RANGE INTERVAL 6 DAY PRECEDING)
