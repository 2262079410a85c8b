"""Structured Streaming jobs. Each accepts a stream of records from any source."""
