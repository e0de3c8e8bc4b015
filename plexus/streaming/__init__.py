"""Structured Streaming jobs over a message topic (Kafka, or a folder of Parquet)."""
