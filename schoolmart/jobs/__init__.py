"""Batch jobs that read input folders and persist their outputs. Run with ``python -m schoolmart``."""
