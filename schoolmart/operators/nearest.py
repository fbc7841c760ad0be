"""Nearest-neighbour search along one ordered column, without a cross join."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from schoolmart.operators.frames import union_all
from schoolmart.operators.joins import lookup_join
from schoolmart.operators.numbering import number_sorted
from schoolmart.scratch import materialize


def find_neighbours(
    queries: DataFrame,
    candidates: DataFrame,
    block_key: str,
    position_col: str,
    tiebreak_col: str,
) -> DataFrame:
    """Pair each query row with the closest candidates at or below, and above, it in its block.

    The nearest candidate is always one of these two. Each is returned in a ``candidate`` struct
    column; ``tiebreak_col`` orders candidates that share a position. Both inputs are sorted
    together, and a running count of candidates gives each query row the indices of its two
    neighbours, so even a very large block is distributed across tasks.
    """
    combined = union_all(
        [
            candidates.select(
                block_key, position_col, F.struct("*").alias("candidate")
            ),
            queries.select(block_key, position_col, F.struct("*").alias("seeker")),
        ]
    ).withColumn("candidates", F.col("candidate").isNotNull().cast("bigint"))
    order_by = [
        block_key,
        position_col,
        F.desc("candidates"),
        F.col("candidate")[tiebreak_col].desc(),
    ]
    ordered = materialize(
        number_sorted(combined, order_by, "_row", accumulate=["candidates"])
    )
    running_count = F.col("cumulative_candidates")
    numbered = ordered.filter(F.col("candidates") == 1).select(
        running_count.alias("_number"), "candidate"
    )
    probes = ordered.filter(F.col("candidates") == 0).select(
        "seeker.*",
        F.explode(F.array(running_count, running_count + 1)).alias("_number"),
    )
    paired = lookup_join(probes, numbered, "_number", "inner").drop("_number")
    return paired.filter(F.col("candidate")[block_key] == F.col(block_key))
