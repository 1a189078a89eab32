WITH hours AS (
    SELECT zone_id, date_trunc('hour', event_time) AS hour_start, avg(pm25) AS pm25
    FROM _valid_air
    WHERE isfinite(pm25) AND pm25 >= 0
    GROUP BY ALL
), days AS (
    SELECT zone_id, date_trunc('month', hour_start)::DATE AS month_start,
           hour_start::DATE AS on_date, if(count(*) >= 18, avg(pm25), NULL) AS level
    FROM hours
    GROUP BY ALL
), spell_starts AS (
    SELECT *, if(level > 60 AND NOT coalesce(lag(level) OVER by_date > 60
                     AND lag(on_date) OVER by_date = on_date - 1, false), on_date, NULL) AS begins
    FROM days
    WINDOW by_date AS (PARTITION BY zone_id, month_start ORDER BY on_date)
), spells AS (
    SELECT *, max(begins) OVER (PARTITION BY zone_id, month_start ORDER BY on_date) AS began
    FROM spell_starts
)
SELECT month_start, zone_id, count(*) AS measured_days, count(level) AS assessed_days,
       count(*) FILTER (level > 60) AS exceedance_days,
       max(if(level > 60, on_date - began + 1, 0)) AS longest_exceedance,
       first(on_date ORDER BY level DESC, on_date) FILTER (level IS NOT NULL) AS worst_date,
       max(level) AS worst_pm25
FROM spells
GROUP BY ALL
