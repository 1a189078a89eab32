SELECT ward_id, window_start, count(*) AS readings, count(*) FILTER (is_late) AS late_readings,
       sum(kwh_reading) AS full_kwh, sum(kwh_reading) FILTER (NOT is_late) AS live_kwh,
       first(is_late ORDER BY voltage DESC, is_late) AS peak_missed
FROM _meter_lateness GROUP BY ALL HAVING bool_or(is_late)
