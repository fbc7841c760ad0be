"""Institute mergers, derived from the original and updated institute codes on EU projects."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from schoolmart.functions.arithmetic import sum_money
from schoolmart.operators.dedupe import deduplicate_by_key
from schoolmart.operators.graph import connected_components, resolve_chains
from schoolmart.operators.joins import lookup_join
from schoolmart.scratch import materialize
from schoolmart.sources.extracts import LINE_NO

ORIGINAL = "codice_istituto_originario"
UPDATED = "codice_istituto_attualizzato"


def resolve_final_successors(projects: DataFrame) -> DataFrame:
    """Resolve each former institute's final successor by following the latest merger at each hop."""
    mergers = projects.filter(F.col(ORIGINAL) != F.col(UPDATED))
    latest_mergers = deduplicate_by_key(
        mergers, ORIGINAL, F.desc_nulls_last("anno_avviso"), F.desc(LINE_NO)
    )
    return resolve_chains(
        latest_mergers.select(ORIGINAL, UPDATED).toDF("node", "next")
    ).select(
        F.col("node").alias("institute_code"),
        F.col("next").alias("next_code"),
        F.col("last").alias("final_code"),
        F.col("hops").cast("int"),
        F.col("last").isNull().alias("loops"),
    )


def find_merger_groups(projects: DataFrame) -> DataFrame:
    """Group institute codes into connected components of the merger graph, with total funding."""
    # A row's two codes share a component, so attribute the amount to one to avoid double counting.
    funded_node = F.struct(
        F.coalesce(ORIGINAL, UPDATED).alias("node"), F.col("importo_autorizzato")
    )
    updated_node = F.struct(
        F.col(UPDATED).alias("node"), F.lit(None).alias("importo_autorizzato")
    )
    node_totals = (
        projects.select(F.inline(F.array(funded_node, updated_node)))
        .filter(F.col("node").isNotNull())
        .groupBy("node")
        .agg(F.sum("importo_autorizzato").alias("authorised"))
    )
    members = materialize(
        node_totals.join(
            connected_components(projects, ORIGINAL, UPDATED), "node", "left"
        ).select(
            F.col("node").alias("institute_code"),
            F.coalesce("root", "node").alias("group_code"),
            "authorised",
        )
    )
    groups = members.groupBy("group_code").agg(
        F.count("*").alias("group_size"),
        sum_money("authorised").alias("group_authorised"),
    )
    return lookup_join(members.drop("authorised"), groups, "group_code", "inner")
