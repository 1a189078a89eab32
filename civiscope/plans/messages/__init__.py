"""Jobs that process the message log and its dead-letter queue."""
