SELECT device_id, count(*) AS failures, count(DISTINCT msg_id) AS distinct_letters,
       min(arrival) AS first_at, max(arrival) AS last_at, arg_max(reason, msg_id) AS last_reason
FROM _described_letters GROUP BY ALL
