WITH cars AS (
    SELECT zone_id, floor(event_ms / 3600000) AS hour_no, avg(vehicle_count) AS traffic
    FROM traffic_signals WHERE zone_id <> '' AND vehicle_count >= 0 GROUP BY ALL
), fumes AS (
    SELECT zone_id, floor(event_ms / 3600000) AS hour_no, avg(no2) AS pollution
    FROM air_quality WHERE zone_id <> '' AND isfinite(no2) AND no2 >= 0 GROUP BY ALL
)
SELECT zone_id, (fumes.hour_no - cars.hour_no)::INT AS lag_hours, count(*) AS pairs,
       if(min(traffic) < max(traffic) AND min(pollution) < max(pollution),
          corr(traffic, pollution), NULL) AS correlation
FROM cars JOIN fumes USING (zone_id)
WHERE lag_hours BETWEEN 0 AND 3
GROUP BY ALL HAVING count(*) >= 24
