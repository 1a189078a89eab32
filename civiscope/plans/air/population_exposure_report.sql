WITH hours AS (
    SELECT zone_id, date_trunc('hour', event_time) AS hour_start, avg(aqi) AS mean
    FROM _valid_air GROUP BY ALL
), months AS (
    SELECT date_trunc('month', hour_start)::DATE AS month_start, zone_id,
           count(*) AS measured_hours, count(*) FILTER (mean > 150) AS unhealthy_hours
    FROM hours GROUP BY ALL
), profiles AS (
    SELECT * FROM zone_profile QUALIFY line_no = max(line_no) OVER (PARTITION BY zone_id)
)
SELECT month_start, zone_id, zone_name, measured_hours, unhealthy_hours,
       unhealthy_hours * population AS person_hours,
       unhealthy_hours * number_schools AS school_hours,
       (row_number() OVER (PARTITION BY month_start
                           ORDER BY person_hours DESC NULLS LAST, zone_id))::INT AS exposure_rank
FROM months LEFT JOIN profiles USING (zone_id)
