"""Helpers for school years, which are encoded as a single integer such as 202324."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from schoolmart.functions.arithmetic import as_column


def start_year(school_year: Column | str) -> Column:
    """Extract the starting calendar year from the first four characters of a school year."""
    return F.substring(as_column(school_year).cast("string"), 1, 4).cast("int")
