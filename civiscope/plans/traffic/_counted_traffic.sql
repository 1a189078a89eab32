-- The last arrival for each junction and time.
SELECT * FROM _valid_traffic QUALIFY msg_id = max(msg_id) OVER (PARTITION BY junction_id, event_ms)
