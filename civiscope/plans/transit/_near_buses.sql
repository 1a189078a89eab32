-- Ordered pairs of buses whose last fixes of a minute are under 200 metres apart.
WITH positions AS (
    SELECT *, date_trunc('minute', event_time) AS minute_start FROM _valid_fixes
    QUALIFY row_number()
        OVER (PARTITION BY bus_id, minute_start ORDER BY event_ms DESC, msg_id DESC) = 1
)
SELECT minute_start, a.bus_id AS bus_a, b.bus_id AS bus_b,
       a.route_id AS route_a, b.route_id AS route_b,
       12742000 * asin(sqrt(least(1, sin(radians(b.lat - a.lat) / 2) ^ 2 + cos(radians(a.lat))
           * cos(radians(b.lat)) * sin(radians(b.lon - a.lon) / 2) ^ 2))) AS distance_m
FROM positions AS a JOIN positions AS b USING (minute_start)
WHERE distance_m < 200
