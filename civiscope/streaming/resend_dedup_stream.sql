SELECT DISTINCT bus_id, route_id, event_ms, lat, lon, speed_kmh, occupancy_pct FROM _valid_fixes
