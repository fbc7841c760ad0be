"""Dry-run validation of raw extracts: report the rows a load would reject, without loading them."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from schoolmart import scratch
from schoolmart.functions.arithmetic import total
from schoolmart.jobs.reporting import report
from schoolmart.operators.frames import union_all, union_with_label
from schoolmart.operators.profiling import row_counts
from schoolmart.operators.validation import REJECT_REASON_COLUMN, ValidationResult
from schoolmart.parallel import map_concurrently
from schoolmart.sources import files
from schoolmart.sources.extracts import EU_COST_LINES, LINE_NO, REGISTRY, Extract
from schoolmart.warehouse.dimensions import school_candidates
from schoolmart.warehouse.facts import DimensionKeys, check_fact, check_keys
from schoolmart.warehouse.loads import FACT_SOURCES
from schoolmart.warehouse.tables import (
    COST_FACTS,
    DIM_PROVINCE,
    DIM_SCHOOL,
    DIM_TIME,
    DIMENSIONS,
    Dimension,
    Fact,
)
from schoolmart.warehouse.virtual import VirtualStar


@dataclass(frozen=True)
class ForeignKeyCheckResult:
    """A fact's source rows, split into valid rows and foreign key violations.

    ``violating`` has one flag column per foreign key, such as ``unknown_school``.
    """

    valid: DataFrame
    violating: DataFrame


@dataclass(frozen=True)
class RejectReport:
    """The source, line number and reason of each rejected row, and per-source ``counts``."""

    rows: DataFrame
    counts: DataFrame


def split_by_foreign_keys(
    df: DataFrame, fact: Fact, dimension_keys: DimensionKeys
) -> ForeignKeyCheckResult:
    """Validate each of a fact's foreign keys on its raw rows. Null keys are treated as valid."""
    validation = check_keys(ValidationResult.of(df), fact, dimension_keys)
    return ForeignKeyCheckResult(
        validation.accepted(), validation.rows.filter(~validation.passed)
    )


def check_foreign_keys(
    spark: SparkSession, extract_folder: str, output_folder: str
) -> DataFrame:
    """Write each fact's violating rows to ``output_folder`` and count them per foreign key."""
    sources = {
        fact: extract.read(spark, extract_folder)
        for fact, extract in FACT_SOURCES.items()
    }
    for fund, fact in COST_FACTS.items():
        sources[fact] = EU_COST_LINES.read(spark, extract_folder).filter(
            F.col("tipo_fondo") == fund
        )

    def validate_fact(fact: Fact) -> DataFrame:
        check_result = split_by_foreign_keys(sources[fact], fact, dimension_keys)
        violating_df = _write_and_reload(
            check_result.violating, files.join(output_folder, fact.name)
        )
        counts = {
            dimension.name: _count_violations(
                sources[fact],
                violating_df.filter(dimension.unknown_reason),
                fact.source_of(column),
            )
            for column, dimension in fact.foreign_keys.items()
        }
        return union_with_label("dim_table", counts)

    with scratch.scope(spark):
        dimension_keys = _compute_post_load_keys(spark, extract_folder, *DIMENSIONS)
        results = map_concurrently(spark, sources, validate_fact)
    return union_with_label(
        "fact_table", {fact.name: counts for fact, counts in results.items()}
    )


def find_rejects(
    spark: SparkSession, extract_folder: str, output_folder: str
) -> RejectReport:
    """Write the rows a load would reject, per source, with their line number, values and reason.

    The accepted and rejected row counts of each source are written alongside them, as ``counts``.
    """
    fact_by_extract = {extract: fact for fact, extract in FACT_SOURCES.items()}
    sources = {
        e: e.read_marked(spark, extract_folder) for e in [*fact_by_extract, REGISTRY]
    }

    def validate_extract(extract: Extract) -> DataFrame:
        if extract in fact_by_extract:
            validation = check_fact(
                sources[extract], fact_by_extract[extract], dimension_keys
            )
        else:
            validation = school_candidates(sources[extract])
        rejects = _write_and_reload(
            validation.rejected(), files.join(output_folder, extract.name)
        )
        return rejects.select(
            F.lit(extract.name).alias("source_table"), LINE_NO, REJECT_REASON_COLUMN
        )

    with scratch.scope(spark):
        dimension_keys = _compute_post_load_keys(spark, extract_folder, DIM_SCHOOL)
        rejected_df = union_all(
            map_concurrently(spark, sources, validate_extract).values()
        )
    source_counts = row_counts(
        {extract.name: source for extract, source in sources.items()}
    )
    counts = (
        union_all([source_counts.toDF("source_table", "row_count"), rejected_df])
        .groupBy("source_table")
        .agg(
            (F.sum("row_count") - F.count(REJECT_REASON_COLUMN)).alias("accepted"),
            F.count(REJECT_REASON_COLUMN).alias("rejected"),
        )
    )
    counts = _write_and_reload(counts, files.join(output_folder, "counts"))
    report(rejects=counts)
    return RejectReport(rejected_df, counts)


def _compute_post_load_keys(
    spark: SparkSession, extract_folder: str, *dimensions: Dimension
) -> DimensionKeys:
    """Return the keys each dimension would hold after a load, materialized once for all facts."""
    star = VirtualStar(spark, extract_folder)
    builders = {
        DIM_TIME: star.years,
        DIM_PROVINCE: star.provinces,
        DIM_SCHOOL: star.schools,
    }
    return map_concurrently(
        spark,
        dimensions,
        lambda dim: scratch.materialize(builders[dim]().select(dim.key)),
    )


def _write_and_reload(df: DataFrame, path: str) -> DataFrame:
    df.hint("rebalance").write.parquet(path, mode="overwrite")
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _count_violations(
    source_df: DataFrame, violating_df: DataFrame, key_column: str
) -> DataFrame:
    source_counts = source_df.agg(
        F.count("*").alias("rows"), F.count_if(F.isnull(key_column)).alias("nulls")
    )
    return union_all([source_counts, violating_df.select(key_column)]).agg(
        total("rows").alias("rows_checked"),
        total("nulls").alias("null_keys"),
        F.count(key_column).alias("violating_rows"),
        F.count_distinct(key_column).alias("violating_keys"),
    )
