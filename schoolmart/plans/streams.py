"""Streaming jobs backfilled from the stored feeds in several batches, stopping after each one."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from schoolmart import scratch
from schoolmart.jobs import parquet_extracts
from schoolmart.operators.frames import union_all
from schoolmart.sources.extracts import REGISTRY
from schoolmart.streaming.enrollment import (
    DailyOrphanImpact,
    EnrollmentLoad,
    ProvinceTotals,
)
from schoolmart.streaming.inbox import replay
from schoolmart.streaming.registry import RegistryUpsert
from schoolmart.warehouse.tables import DIM_SCHOOL


def stream_enrollment_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the enrollment feed and return each accepted or quarantined record exactly once."""
    warehouse = parquet_extracts.trial_load(spark, data_dir, [DIM_SCHOOL])
    job = EnrollmentLoad(warehouse, scratch.new_temp_path(spark, "stream"))
    replay(job, data_dir)
    return union_all([job.accepted(), job.quarantine()]).drop("sent_at")


def stream_province_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the enrollment feed and return final student totals per year, province and level."""
    job = ProvinceTotals(
        REGISTRY.read(spark, data_dir), scratch.new_temp_path(spark, "stream")
    )
    replay(job, data_dir)
    return job.totals()


def stream_daily_orphan_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily percentage of newly reported students in unregistered schools."""
    job = DailyOrphanImpact(
        REGISTRY.read(spark, data_dir), scratch.new_temp_path(spark, "stream")
    )
    replay(job, data_dir)
    return job.days()


def stream_registry_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the registry after upserting a stream that may contain late or duplicate updates."""
    registry_df = REGISTRY.read(spark, data_dir)
    job = RegistryUpsert(spark, scratch.new_temp_path(spark, "stream"))
    job.initialise(registry_df)
    replay(job, data_dir)
    return job.current()
