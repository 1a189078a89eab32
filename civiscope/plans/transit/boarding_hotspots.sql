WITH cells AS (
    SELECT route_id, floor(lat * 500)::INT AS cell_y, floor(lon * 500)::INT AS cell_x,
           avg(lat) AS lat, avg(lon) AS lon,
           sum(greatest(occupancy_pct - prior.occupancy_pct, 0)) / 100 AS boarded,
           sum(greatest(prior.occupancy_pct - occupancy_pct, 0)) / 100 AS alighted
    FROM _bus_steps
    WHERE route_id = prior.route_id AND step_ms <= 120000 AND step_kmh <= 120
      AND occupancy_pct BETWEEN 0 AND 100 AND prior.occupancy_pct BETWEEN 0 AND 100
      AND occupancy_pct <> prior.occupancy_pct
    GROUP BY ALL
)
SELECT *, row_number() OVER (PARTITION BY route_id
                             ORDER BY boarded DESC, cell_y, cell_x)::INT AS position
FROM cells
WHERE boarded > 0
QUALIFY position <= 5
