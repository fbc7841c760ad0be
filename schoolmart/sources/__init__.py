"""Readers and writers for Parquet extracts, CSV and relational databases."""
