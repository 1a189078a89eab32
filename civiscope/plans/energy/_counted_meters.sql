-- The last arrival for each meter and time.
SELECT * FROM _valid_meters QUALIFY msg_id = max(msg_id) OVER (PARTITION BY meter_id, event_ms)
