-- Every third report of an unbroken run of long waits, in arrival order.
SELECT * FROM (
    SELECT *, count_if(avg_wait_sec <= 180) OVER (PARTITION BY junction_id ORDER BY msg_id) AS run
    FROM _valid_traffic
)
WHERE avg_wait_sec > 180
QUALIFY row_number() OVER (PARTITION BY junction_id, run ORDER BY msg_id) % 3 = 0
