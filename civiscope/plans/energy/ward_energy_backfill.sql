SELECT ward_id, window_start, window_start + INTERVAL 15 MINUTE AS window_end,
       sum(kwh_reading) AS total_kwh, avg(power_factor) AS avg_power_factor,
       max(voltage) AS peak_voltage, window_start::DATE AS summary_date
FROM _valid_meters GROUP BY ward_id, window_start
