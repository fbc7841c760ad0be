"""Incremental loads of registry updates and enrollment records into an existing warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from schoolmart import scratch
from schoolmart.operators.dedupe import deduplicate_by_key
from schoolmart.operators.sizing import sized_for
from schoolmart.parallel import run_concurrently
from schoolmart.sources.extracts import (
    ACTIVE_FLAG,
    ENROLLMENT_FEED,
    INACTIVE,
    LINE_NO,
    REGISTRY_UPDATES,
    SCHOOL_CODE,
)
from schoolmart.warehouse import loads
from schoolmart.warehouse.dimensions import (
    check_constraints,
    mark_active,
    school_candidates,
)
from schoolmart.warehouse.facts import conform
from schoolmart.warehouse.store import DELIVERY, Warehouse
from schoolmart.warehouse.tables import DIM_SCHOOL, FACT_ENROLLMENT


def get_latest_per_school(updates: DataFrame) -> DataFrame:
    """Return each school's latest update by ``issued_at``, with ties going to the highest id."""
    return deduplicate_by_key(
        updates, SCHOOL_CODE, F.desc("issued_at"), F.desc("update_id")
    )


def add_new_schools(
    warehouse: Warehouse, updates: DataFrame, source: str = REGISTRY_UPDATES.name
) -> loads.LoadResult:
    """Insert each new school's first update. Existing rows, including placeholders, are kept."""
    candidates = school_candidates(updates.distinct(), position="update_id")
    return loads.insert_if_absent(warehouse, DIM_SCHOOL, candidates, source)


def upsert_schools(
    warehouse: Warehouse, updates: DataFrame, source: str = REGISTRY_UPDATES.name
) -> DataFrame:
    """Upsert each school's latest valid update. Surrogate keys are kept and no rows are deleted.

    Returns the school code and ``outcome`` of every changed row: ``inserted``, ``updated``, or
    ``resolved`` for a placeholder that became a registered school.
    """
    valid_df = check_constraints(mark_active(updates), DIM_SCHOOL).accepted()
    validation = check_constraints(updates.distinct(), DIM_SCHOOL)

    def apply_upsert() -> DataFrame:
        latest_df = scratch.materialize(
            conform(get_latest_per_school(valid_df), DIM_SCHOOL)
        )
        warehouse.recover(DIM_SCHOOL)
        existing_df = warehouse.read(DIM_SCHOOL)
        max_id = loads.get_max_id(existing_df, DIM_SCHOOL)
        updated_df, inserted_df, _ = run_concurrently(
            warehouse.spark,
            lambda: scratch.materialize(_get_changed_records(existing_df, latest_df)),
            lambda: loads.assign_surrogate_keys(
                DIM_SCHOOL, existing_df, latest_df, max_id
            ),
            lambda: loads.keep_rejects(warehouse, source, validation),
        )
        changes_df = updated_df.unionByName(
            inserted_df.withColumn("outcome", F.lit("inserted"))
        )
        unchanged_df = existing_df.join(updated_df, DIM_SCHOOL.key, "left_anti")
        warehouse.rewrite(
            DIM_SCHOOL, unchanged_df.unionByName(changes_df.drop("outcome"))
        )
        return changes_df.select(DIM_SCHOOL.key, "outcome")

    return scratch.computed(warehouse.spark, apply_upsert)


def _get_changed_records(existing_df: DataFrame, latest_df: DataFrame) -> DataFrame:
    """Return updates that differ from the school's existing row, with that row's surrogate key."""
    row_struct = F.struct(*latest_df.columns)
    before_df = existing_df.select(
        DIM_SCHOOL.key, DIM_SCHOOL.id_column, row_struct.alias("_before")
    )
    was_placeholder = F.col("_before")[ACTIVE_FLAG] == INACTIVE
    return (
        latest_df.join(before_df, DIM_SCHOOL.key)
        .filter(row_struct != F.col("_before"))
        .withColumn("outcome", F.when(was_placeholder, "resolved").otherwise("updated"))
        .drop("_before")
    )


def load_returns(
    warehouse: Warehouse,
    feed_df: DataFrame,
    *,
    append: bool,
    source: str = ENROLLMENT_FEED.name,
) -> loads.LoadResult:
    """Load deduplicated enrollment records by appending them or overwriting their year partitions.

    New years are added to the time dimension first. The school dimension is not modified, so
    records for unknown schools are rejected. ``record_id`` is stored as ``line_no``. An append
    skips records that are already loaded or were rejected in another delivery.
    """
    deduplicated_df = feed_df.distinct().withColumn(LINE_NO, F.col("record_id"))
    with scratch.scope(warehouse.spark):
        row_count, _ = run_concurrently(
            warehouse.spark, feed_df.count, lambda: loads.load_years(warehouse, feed_df)
        )
        with sized_for(feed_df, row_count):
            records_df = scratch.materialize(deduplicated_df, dense=True)
        fingerprint = loads.compute_delivery_fingerprint(records_df)
        if append and warehouse.has_rejects(source):
            rejects_df = warehouse.rejects(
                source, f"record_id bigint, {DELIVERY} string"
            )
            other_rejects_df = rejects_df.filter(F.col(DELIVERY) != fingerprint)
            records_df = records_df.join(other_rejects_df, "record_id", "left_anti")
        return loads.load_fact(
            warehouse,
            FACT_ENROLLMENT,
            records_df,
            source,
            append=append,
            series=source,
            delivery=fingerprint,
        )
