SELECT floor(lat * 200)::INT AS cell_y, floor(lon * 200)::INT AS cell_x,
       hour(event_time)::INT AS hour_of_day, count(*) AS fixes, count(DISTINCT bus_id) AS buses,
       count(DISTINCT route_id) AS routes, avg(speed_kmh) AS avg_speed_kmh,
       median(speed_kmh) AS median_speed_kmh, avg(if(speed_kmh < 3, 1, 0)) AS standing_share
FROM _valid_fixes GROUP BY ALL
