WITH signs AS (
    SELECT sensor_id, epoch_ms(epoch_ms(arrived_at)) AS last_seen,
           last(zone_id ORDER BY msg_id) AS zone_id
    FROM air_quality WHERE sensor_id <> '' GROUP BY ALL
)
SELECT sensor_id, last_seen,
       lead(last_seen) OVER (PARTITION BY sensor_id ORDER BY last_seen) AS resumed_at, zone_id
FROM signs
QUALIFY coalesce(resumed_at, max(last_seen) OVER ()) > last_seen + INTERVAL 2 HOUR
