-- Dead letters with their JSON object, if they hold one.
SELECT msg_id, msg_key, epoch_ms(epoch_ms(arrived_at)) AS arrival,
       CASE WHEN json_valid(payload) THEN
           CASE WHEN json_type(payload) = 'OBJECT' THEN payload::JSON END END AS doc,
       coalesce(doc ->> 'error_reason', 'Unknown validation failure') AS reason
FROM dead_letters
