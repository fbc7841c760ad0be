"""Staff job: transform the raw staff CSV into a cleaned export and three summaries."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from schoolmart import scratch
from schoolmart.analytics import workforce
from schoolmart.analytics.workforce import MEN, WOMEN
from schoolmart.functions.parsing import to_integer
from schoolmart.jobs.csv_layout import cleaned_path, raw_path
from schoolmart.jobs.reporting import Report, report
from schoolmart.operators.frames import union_with_label
from schoolmart.operators.profiling import profile_columns
from schoolmart.parallel import map_concurrently, run_concurrently
from schoolmart.sources import files
from schoolmart.sources.csv_binding import cast_integer_columns
from schoolmart.sources.csv_folder import (
    prepare_for_export,
    read_csv,
    scan_extract,
    write_csv,
)
from schoolmart.sources.extracts import STAFF

# Maps each summary file to its grouping column.
SUMMARY_KEYS = {
    "gender_by_order": "ordinescuola",
    "age_dist": "fasciaeta",
    "geo_dist": "provincia",
}

# CSV headers expected by downstream consumers, where they differ from the column name.
_CLEANED_HEADERS = {"pct_female": "%femm"}
_SUMMARY_HEADERS = {
    "men": MEN.upper(),
    "women": WOMEN.upper(),
    "total": "TOTALE",
    "pct_female": "%FEMM",
}
_AGE_HEADERS = {
    **_SUMMARY_HEADERS,
    "pct_female": "PERC_FEMMINE",
    "pct_of_total": "PERC_SUL_TOTALE",
}


def run(
    spark: SparkSession,
    input_folder: str,
    output_folder: str,
    multiline: bool = True,
    gzip: bool = False,
) -> Report:
    """Profile ``staff.csv`` and write the four exports, overwriting any previous output.

    If ``gzip`` is set, the cleaned export is compressed; the summaries never are.
    """
    path = raw_path(input_folder, STAFF)
    files.require(spark, [path])
    with scratch.scope(spark):
        raw_df = scan_extract(spark, path, STAFF, multiline, other_columns=True)
        records = scratch.materialize(raw_df, dense=True)
        staff = cast_integer_columns(records, STAFF).select(*STAFF.columns)
        # Export the raw values, so the load can still distinguish invalid numbers from missing ones.
        metrics = workforce.row_metrics(to_integer(MEN), to_integer(WOMEN))
        profile, _, _ = run_concurrently(
            spark,
            partial(report, staff_profile=profile_columns({STAFF.name: staff})),
            lambda: write_cleaned(
                prepare_for_export(records).withColumns(metrics), output_folder, gzip
            ),
            partial(write_summaries, staff, output_folder),
        )
    return profile


def write_cleaned(
    staff_with_metrics: DataFrame, folder: str, gzip: bool = False
) -> None:
    """Export every staff row with its total and female share."""
    write_csv(
        staff_with_metrics, cleaned_path(folder, STAFF), _CLEANED_HEADERS, gzip=gzip
    )


def read_cleaned(spark: SparkSession, folder: str) -> DataFrame:
    """Read the export written by :func:`write_cleaned`."""
    schema = f"{STAFF.schema}, totale_docenti bigint, pct_female double"
    return read_csv(spark, cleaned_path(folder, STAFF), schema, _CLEANED_HEADERS)


def write_summaries(staff: DataFrame, folder: str) -> None:
    """Export teacher counts by level, age band and province, scanning the input only once."""
    sum_exprs = [F.sum(column).alias(column) for column in (MEN, WOMEN)]
    aggregated_df = scratch.materialize(
        staff.groupBy(*SUMMARY_KEYS.values()).agg(*sum_exprs)
    )

    def export_summary(name: str) -> None:
        key = SUMMARY_KEYS[name]
        if key == "fasciaeta":
            summary = workforce.age_distribution(aggregated_df).drop("rank_no")
        else:
            summary = workforce.gender_by(aggregated_df, key)
        write_csv(
            summary.orderBy(key),
            files.join(folder, f"{name}.csv"),
            _get_summary_headers(key),
        )

    map_concurrently(staff.sparkSession, SUMMARY_KEYS, export_summary)


def read_summaries(spark: SparkSession, folder: str) -> DataFrame:
    """Union the exports of :func:`write_summaries`, with each grouping key as ``group_value``."""

    def read_summary(name: str) -> DataFrame:
        headers = {
            "group_value": SUMMARY_KEYS[name].upper(),
            **_get_summary_headers(SUMMARY_KEYS[name]),
        }
        schema = "group_value string, men bigint, women bigint, total bigint, pct_female double"
        if "pct_of_total" in headers:
            schema += ", pct_of_total double"
        return read_csv(spark, files.join(folder, f"{name}.csv"), schema, headers)

    return union_with_label(
        "summary", map_concurrently(spark, SUMMARY_KEYS, read_summary)
    )


def _get_summary_headers(key: str) -> dict[str, str]:
    return _AGE_HEADERS if key == "fasciaeta" else _SUMMARY_HEADERS
