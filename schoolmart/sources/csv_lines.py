"""Find record boundaries in parallel in large CSV files with multiline quoted fields.

Each task reads the lines of one file split without knowing whether the split starts inside quotes,
so it evaluates both cases. A summary with one row per split then resolves the actual starting state
and the number of preceding records.

A line either preserves the in-quotes state, toggles it, or sets it to a fixed value. The state
after a sequence of lines is therefore the last value set (or the initial state if none was set),
inverted once for each later toggle. The same rule applies to a sequence of splits.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from schoolmart.functions.parsing import BYTE_ORDER_MARK, has_unclosed_quote, strip_bom
from schoolmart.operators.sizing import with_accurate_stats
from schoolmart.scratch import materialize

_SPLIT_KEY = ["file", "offset"]
_QUOTE_STATES = {"outside": False, "inside": True}


def is_line_delimited(spark: SparkSession, path: str) -> bool:
    """Return whether Spark's CSV reader can read every record in single-line mode.

    This is false if a quoted field contains a line break or a record is only whitespace.
    """
    line = strip_bom("value")
    is_unsupported = (line.contains('"') & has_unclosed_quote(line)) | line.rlike(
        r"\A[\x00-\x20]++\z"
    )
    # A cheap prefilter lets nearly all lines skip BOM stripping and regex matching.
    raw_line = F.col("value")
    is_candidate = (
        raw_line.contains('"') | (raw_line < "!") | raw_line.startswith(BYTE_ORDER_MARK)
    )
    return spark.read.text(path).filter(is_candidate & is_unsupported).count() == 0


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Return each raw data ``record`` with a 1-based ``record_no`` across all files in order.

    The read fails if headers differ between files or a file ends inside a quoted field.
    """
    lines_df = materialize(_scan_lines_with_quote_state(spark, path), dense=True)
    resolved_df = lines_df.join(
        with_accurate_stats(_resolve_split_states(lines_df)), _SPLIT_KEY
    )
    begins_inside = F.col("begins_inside")
    file_record_no = F.col("records_before") + _select_by_quote_state(
        "starts", begins_inside
    )
    data_df = resolved_df.filter(
        ~F.col("blank") | _starts_in_quotes(begins_inside)
    ).filter(file_record_no > 1)
    sorted_lines = F.sort_array(F.collect_list(F.struct("offset", "slot", "line")))
    return data_df.groupBy(
        (F.col("in_earlier_files") + file_record_no - 1).alias("record_no")
    ).agg(
        F.regexp_replace(F.array_join(sorted_lines["line"], "\n"), r"\r\z", "").alias(
            "record"
        )
    )


def _select_by_quote_state(prefix: str, begins_inside: Column) -> Column:
    return F.when(begins_inside, F.col(f"{prefix}_if_inside")).otherwise(
        F.col(f"{prefix}_if_outside")
    )


def _starts_in_quotes(begins_inside: Column) -> Column:
    """Return whether a row from :func:`_with_cumulative_quote_state` starts inside quotes."""
    return F.coalesce("last_set", begins_inside) != F.col("flipped")


def _with_cumulative_quote_state(
    transitions_df: DataFrame, window: WindowSpec
) -> DataFrame:
    """Add ``flipped`` and ``last_set``, the net effect of preceding rows on the quote state."""
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    if_outside = F.col("ends_if_outside")
    if_inside = F.col("ends_if_inside")
    flipped = F.count_if(if_outside & ~if_inside).over(preceding_window) % 2 == 1
    reset_value = F.when(if_outside == if_inside, if_outside != F.col("flipped"))
    return transitions_df.withColumn("flipped", flipped).withColumn(
        "last_set", F.last(reset_value, ignorenulls=True).over(preceding_window)
    )


def _scan_lines_with_quote_state(spark: SparkSession, path: str) -> DataFrame:
    line = strip_bom("value")
    lines_df = spark.read.text(path, lineSep="\n").select(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("offset"),
        F.monotonically_increasing_id().alias("slot"),
        F.col("value").alias("line"),
        line.isin("", "\r").alias("blank"),
        (line.contains('"') & has_unclosed_quote(line)).alias("ends_if_outside"),
        (~line.contains('"') | has_unclosed_quote(F.concat(F.lit('"'), line))).alias(
            "ends_if_inside"
        ),
    )
    split_window = Window.partitionBy(*_SPLIT_KEY).orderBy("slot")
    running_window = split_window.rowsBetween(Window.unboundedPreceding, 0)
    start_counts = {}
    for state, in_quotes in _QUOTE_STATES.items():
        starts_record = ~F.col("blank") & ~_starts_in_quotes(F.lit(in_quotes))
        start_counts[f"starts_if_{state}"] = F.count_if(starts_record).over(
            running_window
        )
    return _with_cumulative_quote_state(lines_df, split_window).withColumns(
        start_counts
    )


def _resolve_split_states(lines_df: DataFrame) -> DataFrame:
    agg_exprs = []
    for state, in_quotes in _QUOTE_STATES.items():
        ends_inside = _select_by_quote_state(
            "ends", _starts_in_quotes(F.lit(in_quotes))
        )
        agg_exprs.append(F.max_by(ends_inside, "slot").alias(f"ends_if_{state}"))
        agg_exprs.append(F.max(f"starts_if_{state}").alias(f"starts_if_{state}"))
    first_line = F.min_by("line", F.when(~F.col("blank"), F.col("slot")))
    header = F.rtrim(strip_bom(first_line), F.lit("\r")).alias("header")

    file_window = Window.partitionBy("file").orderBy("offset")
    splits_df = _with_cumulative_quote_state(
        lines_df.groupBy(*_SPLIT_KEY).agg(*agg_exprs, header), file_window
    )
    begins_inside = _starts_in_quotes(F.lit(False))
    record_count = _select_by_quote_state("starts", begins_inside)
    is_last_split = F.lead("offset").over(file_window).isNull()
    splits_df = splits_df.withColumns(
        {
            "begins_inside": begins_inside,
            "records_before": F.sum(record_count).over(file_window) - record_count,
            "unclosed": is_last_split & _select_by_quote_state("ends", begins_inside),
        }
    )
    has_header = (F.col("records_before") == 0) & (record_count > 0)
    data_count = record_count - has_header.cast("int")
    file_header = F.when(has_header, F.col("header"))
    global_window = Window.orderBy(*_SPLIT_KEY)
    error_message = F.when(
        F.col("unclosed"), "A quoted field is never closed in "
    ).when(
        file_header != F.first(file_header, ignorenulls=True).over(global_window),
        "The header differs from that of the other files in ",
    )
    record_offset = F.sum(data_count).over(global_window) - F.sum(data_count).over(
        file_window
    )
    validated_offset = F.when(error_message.isNull(), record_offset).otherwise(
        F.raise_error(F.concat(error_message, "file"))
    )
    return splits_df.select(
        *_SPLIT_KEY,
        "begins_inside",
        "records_before",
        validated_offset.alias("in_earlier_files"),
    )
