"""Change record sources: stored tables, archives, replays and Kafka."""
