"""Load EU-funded projects and cost lines into their three fact tables."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from schoolmart.functions.arithmetic import sum_money
from schoolmart.operators.frames import empty_frame, union_all, union_with_label
from schoolmart.operators.validation import REJECT_REASON_COLUMN
from schoolmart.sources.extracts import EU_COST_LINES, EU_PROJECTS
from schoolmart.warehouse.facts import UNKNOWN_FUND
from schoolmart.warehouse.loads import LoadResult, load_tables
from schoolmart.warehouse.store import Warehouse
from schoolmart.warehouse.tables import EU_FACTS, Table


def run(warehouse: Warehouse, projects: DataFrame, cost_lines: DataFrame) -> DataFrame:
    """Load both extracts against the existing school dimension and return :func:`reconcile_load`.

    The load is idempotent: projects overwrite the years they cover, and cost lines overwrite their
    tables in full.
    """
    inputs = {EU_PROJECTS: projects, EU_COST_LINES: cost_lines}
    results = load_tables(warehouse, inputs.get, EU_FACTS)
    return reconcile_load(warehouse, results)


def reconcile_load(
    warehouse: Warehouse, results: Mapping[Table, LoadResult]
) -> DataFrame:
    """Return the loaded and rejected row counts and authorised amounts for each EU fact table.

    Cost lines with an unknown fund are reported as ``unrouted``.
    """
    is_unrouted = F.col(REJECT_REASON_COLUMN) == UNKNOWN_FUND
    summaries = {
        fact.name: _summarise_load_totals(
            warehouse.read(fact), results[fact].rejected.filter(~is_unrouted)
        )
        for fact in EU_FACTS
    }
    empty_df = empty_frame(warehouse.spark, EU_COST_LINES.schema)
    summaries["unrouted"] = _summarise_load_totals(
        empty_df, results[EU_FACTS[-1]].rejected.filter(is_unrouted)
    )
    return union_with_label("table_name", summaries)


def _summarise_load_totals(loaded: DataFrame, rejected: DataFrame) -> DataFrame:
    amount = F.zeroifnull("importo_autorizzato")
    amount_dfs = [
        loaded.select(amount.alias("loaded")),
        rejected.select(amount.alias("rejected")),
    ]
    return union_all(amount_dfs).agg(
        F.count("loaded").alias("rows_loaded"),
        F.count("rejected").alias("rows_rejected"),
        sum_money("loaded").alias("authorised_loaded"),
        sum_money("rejected").alias("authorised_rejected"),
    )
