"""Validation rules and derived columns for the fact tables."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from schoolmart.functions.arithmetic import RATE_TYPE, rounded_ratio
from schoolmart.operators.validation import ValidationResult
from schoolmart.warehouse.dimensions import check_constraints
from schoolmart.warehouse.tables import (
    COST_FACTS,
    FACT_EU_PROJECTS,
    FACT_STAFF,
    Dimension,
    Fact,
    Table,
)

DimensionKeys = Mapping[Dimension, DataFrame]

UNKNOWN_FUND = "unknown_fund"


def check_keys(
    result: ValidationResult, fact: Fact, dim_keys: DimensionKeys
) -> ValidationResult:
    """Add a check for each of the fact's foreign keys whose dimension is in ``dim_keys``."""
    for column, dimension in fact.foreign_keys.items():
        if dimension in dim_keys:
            source_column = fact.source_of(column)
            result = result.foreign_key(
                source_column, dim_keys[dimension], dimension.unknown_reason
            )
    return result


def check_fact(df: DataFrame, fact: Fact, dim_keys: DimensionKeys) -> ValidationResult:
    """Validate source rows against a fact's required columns, length limits and foreign keys."""
    return check_keys(check_constraints(df, fact), fact, dim_keys)


def check_cost_lines(df: DataFrame, dim_keys: DimensionKeys) -> ValidationResult:
    """Validate all funds' cost lines, rejecting those with no fact table as ``unknown_fund``."""
    is_known_fund = F.coalesce(F.col("tipo_fondo").isin(*COST_FACTS), F.lit(False))
    any_cost_fact = next(iter(COST_FACTS.values()))
    return check_fact(
        ValidationResult.of(df).reject(UNKNOWN_FUND, ~is_known_fund).labelled(),
        any_cost_fact,
        dim_keys,
    )


def staff_measures() -> dict[str, Column]:
    """Return total teachers and the female percentage (two decimal places; 0 if no teachers)."""
    female_count = F.col("docenti_femmine").cast("bigint")
    total_count = F.col("docenti_maschi") + female_count
    pct_female = F.when(
        total_count > 0, rounded_ratio(female_count * 100, total_count)
    ).otherwise(0)
    return {"totale_docenti": total_count, "perc_femmine": pct_female}


def project_rates() -> dict[str, Column]:
    """Return disbursed and certified percentages (two decimal places; 0 if nothing authorised)."""
    authorised_amount = F.col("importo_autorizzato")

    def percent_of_authorised(amount_column: str) -> Column:
        # The decimal quotient has scale 18, enough to avoid false rounding ties for 15-digit amounts.
        rounded_pct = F.round(F.col(amount_column) * 100 / authorised_amount, 2)
        return F.when(authorised_amount > 0, rounded_pct).otherwise(0).cast(RATE_TYPE)

    return {
        "perc_erogato": percent_of_authorised("importo_erogato"),
        "perc_certificato": percent_of_authorised("importo_certificato"),
    }


_DERIVED_COLUMNS_BY_FACT = {FACT_STAFF: staff_measures, FACT_EU_PROJECTS: project_rates}


def conform(accepted_df: DataFrame, table: Table) -> DataFrame:
    """Conform accepted source rows to the table's schema, excluding the surrogate key."""
    df = accepted_df.selectExpr(*table.renamed)
    return (
        df.withColumns(_DERIVED_COLUMNS_BY_FACT[table]())
        if table in _DERIVED_COLUMNS_BY_FACT
        else df
    )
