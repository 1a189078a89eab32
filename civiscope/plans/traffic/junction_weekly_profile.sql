SELECT junction_id, isodow(event_time)::INT AS weekday, hour(event_time)::INT AS hour_of_day,
       count(*) AS reports, avg(vehicle_count) FILTER (vehicle_count >= 0) AS avg_vehicles,
       sum(vehicle_count::BIGINT * avg_wait_sec) FILTER (vehicle_count > 0)
           / sum(vehicle_count) FILTER (vehicle_count > 0) AS weighted_wait_sec,
       avg(if(avg_wait_sec > 180, 1, 0)) AS long_wait_share,
       avg(if(upper(signal_phase) = 'RED', 1, 0)) AS red_share,
       avg(if(upper(signal_phase) = 'GREEN', 1, 0)) AS green_share,
       avg(if(upper(signal_phase) = 'YELLOW', 1, 0)) AS yellow_share
FROM _valid_traffic GROUP BY ALL
