"""Sinks that write to Parquet folders and relational databases."""
