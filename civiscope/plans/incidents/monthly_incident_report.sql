WITH raised AS (
    SELECT 'TRAFFIC_GRIDLOCK' AS alert_type, msg_id, zone_id, junction_id AS device,
           event_time::DATE AS alert_date
    FROM _gridlocks_by_arrival
    UNION
    SELECT 'AQI_EMERGENCY', msg_id, zone_id, sensor_id, event_time::DATE FROM _selected_breaches
)
SELECT date_trunc('month', alert_date)::DATE AS month_start, zone_id, alert_type,
       count(*) AS alerts,
       count(DISTINCT device) AS devices, count(DISTINCT alert_date)::INT AS alert_days,
       first(alert_date ORDER BY that_day DESC, alert_date) AS worst_date
FROM (SELECT *, count(*) OVER (PARTITION BY alert_type, zone_id, alert_date) AS that_day
      FROM raised)
GROUP BY ALL
