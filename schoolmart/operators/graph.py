"""Chain resolution and connected components over an edge list.

Both algorithms halve the remaining path lengths in each iteration, so a chain of a million edges
takes about twenty iterations. Each iteration is materialized in the shared scratch directory, which
truncates the lineage and lets the job recover from executor loss.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from schoolmart.operators.joins import lookup_join
from schoolmart.scratch import materialize


def resolve_chains(edges: DataFrame) -> DataFrame:
    """Follow ``edges`` (``node``, ``next``; one per node) to a node with no outgoing edge.

    Adds ``last``, the terminal node, and ``hops``, the number of edges to it. Both are null for
    a path that is in or enters a cycle.
    """
    paths = materialize(
        edges.select(
            "node",
            "next",
            F.col("next").alias("last"),
            F.lit(1).cast("bigint").alias("hops"),
            F.lit(False).alias("ended"),
        )
    )
    # Every unresolved finite path has a shorter one as its suffix, so each iteration resolves at
    # least one of them. Once an iteration resolves none, only cycles remain.
    unresolved_count = None
    while True:
        paths = materialize(_jump_pointers(paths))
        previous_count = unresolved_count
        unresolved_count = paths.filter(~F.col("ended")).count()
        if unresolved_count in (0, previous_count):
            break
    result_cols = [
        F.when(F.col("ended"), F.col(name)).alias(name) for name in ("last", "hops")
    ]
    return paths.select("node", "next", *result_cols)


def _jump_pointers(paths: DataFrame) -> DataFrame:
    """Extend each unresolved path with the path that starts at its current end node."""
    successors = paths.select(
        F.col("node").alias("last"), F.struct("last", "hops", "ended").alias("onward")
    )
    extended = lookup_join(paths.filter(~F.col("ended")), successors, "last").select(
        "node",
        "next",
        F.coalesce("onward.last", "last").alias("last"),
        (F.col("hops") + F.coalesce("onward.hops", F.lit(0))).alias("hops"),
        F.coalesce("onward.ended", F.lit(True)).alias("ended"),
    )
    return paths.filter("ended").unionByName(extended)


def connected_components(df: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Map each connected ``node`` to its ``root``, the smallest node in its component.

    Edges are undirected. Roots and isolated nodes are omitted. The algorithm belongs to the
    connect-and-shortcut family (Liu and Tarjan, "Simple Concurrent Labeling Algorithms for
    Connected Components", 2019). The number of edges never grows.
    """
    edges = materialize(_build_edges(df, F.col(src_col), F.col(dst_col)).distinct())
    while True:
        edges = materialize(_compress_paths(edges))
        if edges.filter("moved").isEmpty():
            return edges.select(F.col("high").alias("node"), F.col("low").alias("root"))


def _build_edges(df: DataFrame, src, dst, *extra_cols) -> DataFrame:
    endpoints = [F.greatest(src, dst).alias("high"), F.least(src, dst).alias("low")]
    return df.filter(src != dst).select(*endpoints, *extra_cols)


def _compress_paths(edges: DataFrame) -> DataFrame:
    """Rewire edges towards the roots, where a node's parent is its smallest lower neighbour.

    An edge to the parent is redirected to the grandparent. Any other edge is redirected to the
    parents of both endpoints. At convergence, every component is a star centred on its root.
    """
    parents = edges.groupBy("high").agg(F.min("low"))
    joined = lookup_join(
        edges.select("high", "low"), parents.toDF("high", "high_parent"), "high"
    )
    joined = lookup_join(joined, parents.toDF("low", "low_parent"), "low")
    is_parent_edge = F.col("high_parent") == F.col("low")
    rewired = _build_edges(
        joined,
        F.when(is_parent_edge, F.col("high")).otherwise(F.col("high_parent")),
        F.coalesce("low_parent", "low"),
        (~is_parent_edge | F.col("low_parent").isNotNull()).alias("moved"),
    )
    return rewired.groupBy("high", "low").agg(F.max("moved").alias("moved"))
