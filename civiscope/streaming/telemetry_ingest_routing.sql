SELECT msg_id, topic, destination, out_key FROM _routed_messages
