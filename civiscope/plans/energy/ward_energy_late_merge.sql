SELECT ward_id, window_start, sum(kwh_reading) AS total_kwh, avg(power_factor) AS avg_power_factor,
       max(voltage) AS peak_voltage, count(*) AS readings,
       max(if(arrived_at < TIMESTAMPTZ '2025-05-01 12:07:00+00', 1, 2)) AS last_load
FROM _counted_meters GROUP BY ALL
