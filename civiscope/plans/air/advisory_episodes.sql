WITH marked AS (
    SELECT *, opens <= lag(opens) OVER (PARTITION BY zone_id ORDER BY opens) + INTERVAL 10 MINUTE
              AS continues
    FROM _advisory_windows
), numbered AS (
    SELECT *, sum(if(continues, 0, 1)) OVER (PARTITION BY zone_id ORDER BY opens) AS episode
    FROM marked
)
SELECT zone_id, min(opens) AS episode_start, max(opens) + INTERVAL 10 MINUTE AS episode_end,
       count(*) AS windows, max(total / readings) AS peak_avg_aqi,
       first(opens ORDER BY total / readings DESC, opens) AS peak_window_start
FROM numbered GROUP BY zone_id, episode
