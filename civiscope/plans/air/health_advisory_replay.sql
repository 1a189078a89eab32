SELECT line_no, zone_id, zone_name, population, number_schools,
       round(100 * total / readings) / 100 AS rolling_avg_aqi, readings,
       opens::VARCHAR AS window_start, (opens + INTERVAL 10 MINUTE)::VARCHAR AS window_end
FROM _advisory_windows JOIN zone_profile USING (zone_id)
