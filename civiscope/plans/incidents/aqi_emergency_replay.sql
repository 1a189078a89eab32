SELECT sensor_id, event_ms, zone_id, aqi, min(asked_ms) + 120000 AS due_ms, count(*) AS breaches
FROM _selected_breaches GROUP BY ALL
