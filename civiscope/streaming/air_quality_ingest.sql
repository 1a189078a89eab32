SELECT * EXCLUDE (topic) FROM _routed_messages WHERE topic = 'air_quality'
