-- The last trimmed line of each route.
WITH lines AS (
    SELECT line_no,
           regexp_replace(COLUMNS(* EXCLUDE (line_no)), '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g')
    FROM route_schedule
)
SELECT route_id, line_no, route_name, terminal, scheduled_arrival_time,
       if(regexp_full_match(scheduled_arrival_time, '([01][0-9]|2[0-3]):[0-5][0-9]'),
          scheduled_arrival_time[1:2]::INT * 60 + scheduled_arrival_time[4:5]::INT,
          NULL) AS arrival_minute,
       count(*) OVER (PARTITION BY route_id) - 1 AS replaced_lines
FROM lines WHERE route_id <> ''
QUALIFY line_no = max(line_no) OVER (PARTITION BY route_id)
