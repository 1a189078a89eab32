WITH levels AS (
    SELECT zone_id, sensor_id, date_trunc('hour', epoch_ms(event_ms)) AS hour_start,
           avg(pm25) AS level
    FROM air_quality
    WHERE sensor_id <> '' AND zone_id <> '' AND event_ms IS NOT NULL AND isfinite(pm25) AND pm25 > 0
    GROUP BY ALL
), ratios AS (
    SELECT *, level / median(level) OVER peers AS ratio
    FROM levels WINDOW peers AS (PARTITION BY zone_id, hour_start) QUALIFY count(*) OVER peers >= 3
)
SELECT zone_id, sensor_id, hour_start::DATE AS reading_date, count(*)::INT AS hours,
       median(ratio) AS median_ratio, median(ratio) < 0.8 OR median(ratio) > 1.25 AS drifting
FROM ratios GROUP BY ALL HAVING count(*) >= 6
