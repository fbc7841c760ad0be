"""Warehouse loads. Invalid rows never fail a load: they are quarantined with a reject reason.

All loads are idempotent, except an append without a ``series``. Each load validates its rows once
and cleans up its scratch tables when it finishes.
"""

from __future__ import annotations

from collections.abc import Callable, Collection
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from schoolmart import scratch
from schoolmart.operators.dedupe import distinct_keys
from schoolmart.operators.joins import exclude_known_keys
from schoolmart.operators.numbering import (
    number_by_position,
    number_sorted,
    number_unordered,
)
from schoolmart.operators.sizing import sized_for, ensure_parallelism
from schoolmart.operators.validation import REJECT_REASON_COLUMN, ValidationResult
from schoolmart.parallel import map_concurrently, run_concurrently
from schoolmart.sources.extracts import (
    ENROLLMENT,
    EU_COST_LINES,
    EU_PROJECTS,
    LINE_NO,
    REGISTRY,
    STAFF,
    Extract,
)
from schoolmart.warehouse import dimensions
from schoolmart.warehouse.facts import (
    UNKNOWN_FUND,
    DimensionKeys,
    check_cost_lines,
    check_fact,
    conform,
)
from schoolmart.warehouse.store import Warehouse, get_sort_order
from schoolmart.warehouse.tables import (
    COST_FACTS,
    DIM_PROVINCE,
    DIM_SCHOOL,
    DIM_TIME,
    FACT_ENROLLMENT,
    FACT_EU_PROJECTS,
    FACT_STAFF,
    Dimension,
    Fact,
    Table,
)

PROVINCE_SOURCE = "staff_provinces"
FACT_SOURCES = {
    FACT_STAFF: STAFF,
    FACT_ENROLLMENT: ENROLLMENT,
    FACT_EU_PROJECTS: EU_PROJECTS,
}


@dataclass(frozen=True)
class LoadResult:
    """The ``inserted`` row count and ``rejected`` rows of a load. New IDs start at ``after + 1``."""

    inserted: int
    after: int
    rejected: DataFrame | None


def compute_delivery_fingerprint(df: DataFrame) -> str:
    """Return a content fingerprint of a delivery, independent of row order and file layout."""
    columns = [df[name] for name in df.columns if name != REJECT_REASON_COLUMN]
    # xxhash64 skips nulls, so include a null indicator for each column.
    row_hash = F.xxhash64(*columns, *[column.isNull() for column in columns])
    count, checksum = df.agg(
        F.count("*"), F.sum(row_hash.cast("decimal(20, 0)"))
    ).first()
    return f"rows-{count}-{int(checksum or 0) % 2**64:016x}"


def read_dimension_keys(warehouse: Warehouse, *parent_dims: Dimension) -> DimensionKeys:
    """Read keys for foreign key checks. Raise on a missing table rather than reject every row."""
    for dimension in parent_dims:
        if not warehouse.exists(dimension):
            raise FileNotFoundError(
                f"Load {dimension.name} into {warehouse.location} first."
            )
    return {dimension: warehouse.keys(dimension) for dimension in parent_dims}


def get_max_id(df: DataFrame, table: Table) -> int:
    """Return the maximum surrogate key in ``df``, or 0 if it is empty."""
    max_row = df.select(table.id_column).orderBy(F.desc(table.id_column)).first()
    return max_row[0] if max_row else 0


def assign_surrogate_keys(
    dimension: Dimension,
    existing_df: DataFrame,
    conformed_df: DataFrame,
    id_offset: int,
) -> DataFrame:
    """Return the conformed rows with a new natural key, with IDs starting at ``id_offset + 1``."""
    new_df = exclude_known_keys(conformed_df, existing_df, dimension.key)
    numbered_df = number_sorted(
        new_df, [*get_sort_order(dimension), dimension.key], dimension.id_column
    )
    return numbered_df.withColumn(
        dimension.id_column, F.col(dimension.id_column) + id_offset
    )


def insert_if_absent(
    warehouse: Warehouse,
    dimension: Dimension,
    candidates: ValidationResult,
    source: str | None,
) -> LoadResult:
    """Insert valid candidates with a new natural key. Existing rows are never updated.

    If ``source`` is given, rejected candidates are quarantined under that name.
    """

    def insert_new_rows() -> tuple[int, int]:
        warehouse.recover(dimension)
        existing_df = warehouse.read(dimension)
        id_offset = get_max_id(existing_df, dimension)
        new_df = assign_surrogate_keys(
            dimension, existing_df, conform(checked.accepted(), dimension), id_offset
        )
        inserted_count = new_df.count()
        with sized_for(new_df, inserted_count):
            warehouse.append(dimension, new_df)
        return inserted_count, id_offset

    with scratch.scope(warehouse.spark):
        checked = candidates.for_reuse() if source else candidates
        load_stats, rejected_df = run_concurrently(
            warehouse.spark,
            insert_new_rows,
            lambda: source and keep_rejects(warehouse, source, checked),
        )
    return LoadResult(*load_stats, rejected_df)


def keep_rejects(
    warehouse: Warehouse,
    source: str,
    checked: ValidationResult,
    delivery: str | None = None,
) -> DataFrame:
    """Write and return the rejected rows. ``delivery`` defaults to the content fingerprint."""
    delivery_id = delivery or compute_delivery_fingerprint(checked.rows)
    return warehouse.keep_rejects(source, delivery_id, checked.rejected())


def load_years(warehouse: Warehouse, *extract_dfs: DataFrame) -> LoadResult:
    """Insert new school years from the extracts into the time dimension."""
    return insert_if_absent(
        warehouse, DIM_TIME, dimensions.build_time_candidates(*extract_dfs), source=None
    )


def load_provinces(
    warehouse: Warehouse, staff_df: DataFrame, registry_df: DataFrame
) -> LoadResult:
    """Insert new provinces from the staff extract into the province dimension."""
    candidates = dimensions.build_province_candidates(staff_df, registry_df)
    return insert_if_absent(warehouse, DIM_PROVINCE, candidates, PROVINCE_SOURCE)


def load_schools(
    warehouse: Warehouse, registry_df: DataFrame, enrollment_df: DataFrame | None
) -> LoadResult:
    """Insert new schools and, given ``enrollment_df``, placeholders for unregistered ones."""
    candidates = dimensions.school_candidates(registry_df, enrollment_df)
    return insert_if_absent(warehouse, DIM_SCHOOL, candidates, REGISTRY.name)


def load_fact(
    warehouse: Warehouse,
    fact: Fact,
    source_df: DataFrame,
    source: str,
    *,
    append: bool = False,
    series: str | None = None,
    delivery: str | None = None,
    against: Collection[Dimension] | None = None,
) -> LoadResult:
    """Load line-numbered source rows into a fact table partitioned by year.

    By default, every year partition with at least one valid input row is overwritten, so the input
    must contain complete years. IDs follow ``line_no`` order and continue from the maximum retained
    ID. Foreign keys are validated against all of the fact's stored dimensions, or only those in
    ``against``.

    ``series`` identifies the sequence that ``line_no`` belongs to. An append skips lines of that
    series that are already loaded. Receipts act as a write-ahead log and are verified against the
    stored rows, so the append is idempotent no matter where an earlier load failed.
    """
    parent_dims = [
        dim for dim in fact.foreign_keys.values() if against is None or dim in against
    ]
    receipt_columns = [LINE_NO, F.xxhash64(*fact.types).alias("checksum")]

    def write_valid_rows() -> tuple[int, int]:
        warehouse.recover(fact)
        valid_df = conform(checked.accepted(), fact)
        if append and series and warehouse.has_receipts(series):
            existing_df = warehouse.read(fact).select(*receipt_columns)
            # Force a sort-merge join: Spark underestimates two columns of a compressed fact table
            # and would broadcast millions of rows.
            loaded_df = warehouse.receipts(series).join(
                existing_df.hint("merge"), existing_df.columns, "left_semi"
            )
            with sized_for(existing_df, existing_df.count()):
                valid_df = scratch.materialize(
                    valid_df.join(loaded_df, LINE_NO, "left_anti"), dense=True
                )
        get_id_offset = partial(
            _get_max_retained_id, warehouse, fact, None if append else valid_df
        )
        inserted_count, id_offset = run_concurrently(
            warehouse.spark, valid_df.count, get_id_offset
        )
        numbered_df = number_by_position(
            valid_df, LINE_NO, fact.id_column, id_offset, inserted_count
        )
        write_fn = warehouse.append if append else warehouse.replace_years
        # Size the tasks by row count: each buffers the rows it reads, for either a shuffle or a sort.
        with sized_for(numbered_df, inserted_count):
            if series:
                # Materialize so the receipt and fact writes don't each repeat the numbering shuffle.
                numbered_df = scratch.materialize(numbered_df, dense=True)
                warehouse.keep_receipts(series, numbered_df.select(*receipt_columns))
            write_fn(fact, numbered_df)
        return inserted_count, id_offset

    with scratch.scope(warehouse.spark):
        partitioned_df = ensure_parallelism(source_df, F.shiftright(LINE_NO, 12))
        checked = check_fact(
            partitioned_df, fact, read_dimension_keys(warehouse, *parent_dims)
        ).for_reuse()
        load_stats, rejected_df = run_concurrently(
            warehouse.spark,
            write_valid_rows,
            partial(keep_rejects, warehouse, source, checked, delivery),
        )
    return LoadResult(*load_stats, rejected_df)


def _get_max_retained_id(
    warehouse: Warehouse, fact: Fact, replacements: DataFrame | None
) -> int:
    """Return the maximum stored ID, excluding partitions that ``replacements`` will overwrite."""
    if not warehouse.years(fact):
        return 0
    year_column = fact.year_column
    id_column = fact.id_column
    max_ids_df = (
        warehouse.read(fact).groupBy(year_column).agg(F.max(id_column).alias(id_column))
    )
    if replacements is not None:
        max_ids_df = exclude_known_keys(
            max_ids_df, distinct_keys(replacements, year_column), year_column
        )
    return get_max_id(max_ids_df, fact)


def load_cost_lines(warehouse: Warehouse, lines: DataFrame) -> dict[Table, LoadResult]:
    """Split a full extract of cost lines by fund and overwrite each fund's fact table.

    Each table's result includes the rejected lines for its fund and those with an unknown fund.
    """

    def write_fund(fund: str, fact: Fact) -> int:
        # Assign IDs per fund: numbering both at once would make each task sort its entire input.
        fund_df = checked.accepted().filter(F.col("tipo_fondo") == fund)
        warehouse.overwrite(fact, number_unordered(fund_df, fact.id_column))
        return warehouse.read(fact).count()

    with scratch.scope(warehouse.spark):
        checked = check_cost_lines(
            lines, read_dimension_keys(warehouse, DIM_SCHOOL)
        ).for_reuse()
        *counts, rejected_df = run_concurrently(
            warehouse.spark,
            *[partial(write_fund, fund, fact) for fund, fact in COST_FACTS.items()],
            partial(keep_rejects, warehouse, EU_COST_LINES.name, checked),
        )
    is_unknown_fund = F.col(REJECT_REASON_COLUMN) == UNKNOWN_FUND
    return {
        fact: LoadResult(
            count,
            0,
            rejected_df.filter(is_unknown_fund | (F.col("tipo_fondo") == fund)),
        )
        for (fund, fact), count in zip(COST_FACTS.items(), counts)
    }


def get_required_extracts(tables: Collection[Table]) -> list[Extract]:
    """Return the extracts that :func:`load_tables` reads for the given tables."""
    extracts_by_table = {
        DIM_TIME: (STAFF, ENROLLMENT),
        DIM_PROVINCE: (STAFF, REGISTRY),
        DIM_SCHOOL: (REGISTRY, ENROLLMENT),
        **{fact: (extract,) for fact, extract in FACT_SOURCES.items()},
        **dict.fromkeys(COST_FACTS.values(), (EU_COST_LINES,)),
    }
    return list(
        dict.fromkeys(
            extract for table in tables for extract in extracts_by_table[table]
        )
    )


def load_tables(
    warehouse: Warehouse,
    read_extract: Callable[[Extract], DataFrame],
    tables: Collection[Table],
    against: Collection[Dimension] | None = None,
    repaired: bool = False,
) -> dict[Table, LoadResult]:
    """Load the given tables from the extracts returned by ``read_extract``, dimensions first.

    Foreign keys are validated against all stored dimensions, or only those in ``against``.
    Placeholder schools are added unless the registry is already ``repaired``.
    """
    dimension_loaders = {
        DIM_TIME: lambda: load_years(
            warehouse, read_extract(STAFF), read_extract(ENROLLMENT)
        ),
        DIM_PROVINCE: lambda: load_provinces(
            warehouse, read_extract(STAFF), read_extract(REGISTRY)
        ),
        DIM_SCHOOL: lambda: load_schools(
            warehouse,
            read_extract(REGISTRY),
            None if repaired else read_extract(ENROLLMENT),
        ),
    }
    selected_dims = [
        dimension for dimension in dimension_loaders if dimension in tables
    ]
    results = map_concurrently(
        warehouse.spark, selected_dims, lambda dimension: dimension_loaders[dimension]()
    )

    def run_fact_load(fact: Fact) -> dict[Table, LoadResult]:
        extract = FACT_SOURCES[fact]
        return {
            fact: load_fact(
                warehouse, fact, read_extract(extract), extract.name, against=against
            )
        }

    fact_loaders = [
        partial(run_fact_load, fact) for fact in FACT_SOURCES if fact in tables
    ]
    if any(fact in tables for fact in COST_FACTS.values()):
        fact_loaders.append(
            partial(load_cost_lines, warehouse, read_extract(EU_COST_LINES))
        )
    for fact_results in run_concurrently(warehouse.spark, *fact_loaders):
        results |= fact_results
    return results
