"""Structured Streaming jobs that ingest Parquet deliveries from an inbox directory."""
