"""Queries for EU funding and mergers between the recipient institutes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from schoolmart.analytics import funding, mergers
from schoolmart.sources.extracts import ENROLLMENT, EU_COST_LINES, EU_PROJECTS, REGISTRY


def eu_funding_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the authorised, disbursed, certified and reported amounts by funding call and status."""
    return funding.funding_funnel(EU_PROJECTS.read(spark, data_dir))


def eu_cost_item_absorption(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the absorption rate by cost item and funding zone, using the revised budgets."""
    return funding.cost_item_absorption(EU_COST_LINES.read(spark, data_dir))


def eu_cost_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each application's cost lines against the amount authorised for its projects."""
    projects_df = EU_PROJECTS.read(spark, data_dir)
    return funding.cost_reconciliation(projects_df, EU_COST_LINES.read(spark, data_dir))


def eu_fund_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the institutes in each fund by authorised amount, with their cumulative share."""
    return funding.fund_concentration(EU_PROJECTS.read(spark, data_dir))


def institute_funds_per_student(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute funding per student across each institute's schools, including unfunded institutes."""
    extracts = (ENROLLMENT, REGISTRY, EU_PROJECTS)
    return funding.funds_per_student(
        *[extract.read(spark, data_dir) for extract in extracts]
    )


def institute_successors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each former institute to its final successor through merger chains of any length."""
    return mergers.resolve_final_successors(EU_PROJECTS.read(spark, data_dir))


def institute_merger_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group institute codes into connected components of the merger graph, with funding totals."""
    return mergers.find_merger_groups(EU_PROJECTS.read(spark, data_dir))
