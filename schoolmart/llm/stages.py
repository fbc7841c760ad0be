"""Run checkpointed pipeline stages so that a failed job resumes after its last completed stage.

Tables are written to ``<output>/<input fingerprint>/<stage>/<attempt>``. Each attempt has its own
directory, so nothing is overwritten or deleted, and changed inputs start a new run alongside the
existing tables. Code changes are not detected: use a new output directory after changing a stage.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from schoolmart import scratch
from schoolmart.llm.corpus import read_table, repartition_small_table, write_and_reload
from schoolmart.sources import files

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


@dataclass(frozen=True)
class StageResult:
    """A stage's output path and row count, and whether it was reused from a previous run."""

    name: str
    path: str
    rows: int
    reused: bool


def run_stages(
    spark: SparkSession,
    stages: Sequence[tuple[str, Stage]],
    input_dir: str,
    output_dir: str,
    other_inputs: Sequence[str] = (),
) -> Iterator[StageResult]:
    """Run the stages on the ``documents`` table, yielding each result as soon as it is written.

    ``other_inputs`` names any additional tables in ``input_dir`` that the stages read. A missing
    table raises before any stage runs. Rerunning a stage also reruns all downstream stages.
    """
    inputs = [
        read_table(spark, input_dir, name) for name in ("documents", *other_inputs)
    ]
    upstream_id = _fingerprint_tables(inputs)
    root = files.join(output_dir, upstream_id)
    docs = repartition_small_table(inputs[0], "doc_id")
    for name, stage in stages:
        stage_dir = files.join(root, name)
        completed_attempt = _find_completed_attempt(spark, stage_dir, upstream_id)
        attempt = completed_attempt or f"{uuid.uuid4().hex[:16]}-from-{upstream_id}"
        path = files.join(stage_dir, attempt)
        if not completed_attempt:
            with scratch.scope(spark):
                write_and_reload(stage(spark, docs, input_dir), path)
        docs = spark.read.parquet(path)
        upstream_id = attempt.partition("-")[0]
        yield StageResult(name, path, docs.count(), reused=bool(completed_attempt))


def _fingerprint_tables(tables: Sequence[DataFrame]) -> str:
    """Hash the tables' file paths, sizes and modification times without reading data columns."""
    metadata_cols = [
        f"_metadata.file_{field}" for field in ("path", "size", "modification_time")
    ]
    hashes = [
        table.select(F.xxhash64(*metadata_cols).alias("file")) for table in tables
    ]
    digest = (
        reduce(DataFrame.union, hashes).distinct().agg(F.bit_xor("file")).first()[0]
    )
    return f"{(digest or 0) % 2**64:016x}"


def _find_completed_attempt(
    spark: SparkSession, stage_dir: str, upstream_id: str
) -> str | None:
    """Return the name of a fully written attempt derived from ``upstream_id``, if there is one."""
    for name in files.list_names(spark, stage_dir):
        if name.endswith(upstream_id) and files.is_complete(
            spark, files.join(stage_dir, name)
        ):
            return name
    return None
