"""Collect and log job summaries."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Row

from schoolmart.parallel import run_concurrently

log = logging.getLogger("schoolmart")

Report = dict[str, list[Row]]


def report(**summaries: DataFrame) -> Report:
    """Collect small summary DataFrames to the driver, log their rows and return them by name."""
    spark = next(iter(summaries.values())).sparkSession
    results = run_concurrently(
        spark, *[summary.collect for summary in summaries.values()]
    )
    for title, rows in zip(summaries, results):
        for row in rows:
            log.info("%s: %s", title, row.asDict())
    return dict(zip(summaries, results))
