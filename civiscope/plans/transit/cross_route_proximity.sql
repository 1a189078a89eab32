SELECT route_a, route_b, count(*) AS encounters, count(DISTINCT minute_start) AS minutes,
       min(distance_m) AS min_distance_m, min(minute_start) AS first_minute,
       max(minute_start) AS last_minute
FROM _near_buses WHERE route_a < route_b GROUP BY ALL
