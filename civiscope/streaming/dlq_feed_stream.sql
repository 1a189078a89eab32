SELECT msg_id, arrival AS arrived_at, doc ->> 'source_topic' AS source_topic, category, device_id,
       reason,
       '[DLQ LOGGED] Type: ' || category || ' | Device: ' || device_id || ' | Reason: ' || reason
           AS line
FROM _described_letters
