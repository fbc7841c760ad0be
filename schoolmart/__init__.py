"""Spark jobs that clean school-system extracts, load a star schema and analyse it."""

__version__ = "0.2.0"
