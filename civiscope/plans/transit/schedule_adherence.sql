WITH timed AS (
    SELECT *, event_time::DATE AS service_date, service_date + to_minutes(arrival_minute) AS due_at,
           if(at_terminal, event_ms - epoch_ms(due_at), NULL) AS offset_ms
    FROM _terminal_fixes JOIN _clean_schedule USING (route_id)
    WHERE arrival_minute IS NOT NULL
)
SELECT route_id, service_date, due_at, if(at_terminal, bus_id, NULL) AS bus_id, offset_ms,
       coalesce(abs(offset_ms) <= 300000, false) AS on_time
FROM timed
QUALIFY row_number() OVER (PARTITION BY route_id, service_date
                           ORDER BY abs(offset_ms) NULLS LAST, event_ms, msg_id) = 1
