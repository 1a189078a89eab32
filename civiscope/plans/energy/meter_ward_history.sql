WITH changes AS (
    SELECT *, row_number() OVER in_order AS reading_no,
           count(*) OVER (PARTITION BY meter_id) AS total
    FROM _counted_meters
    WINDOW in_order AS (PARTITION BY meter_id ORDER BY event_ms)
    QUALIFY ward_id IS DISTINCT FROM lag(ward_id) OVER in_order
)
SELECT meter_id, (row_number() OVER in_order)::INT AS version, ward_id, event_ms AS valid_from_ms,
       lead(event_ms) OVER in_order AS valid_to_ms,
       coalesce(lead(reading_no) OVER in_order, total + 1) - reading_no AS readings
FROM changes
WINDOW in_order AS (PARTITION BY meter_id ORDER BY event_ms)
