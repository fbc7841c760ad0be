"""Skew-resistant many-to-one joins against lookup tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from schoolmart.operators.sizing import can_broadcast

ROWS_PER_SALT = 100_000
MAX_SALTS = 20_000
MAX_HOT_KEYS = 20_000


def lookup_join(
    df: DataFrame, lookup: DataFrame, key: str, how: str = "left"
) -> DataFrame:
    """Join ``df`` to a ``lookup`` that has at most one row per ``key``.

    ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``. A lookup that passes the size
    check is broadcast to avoid a shuffle. Otherwise this falls back to :func:`salted_join`.
    """
    if can_broadcast(lookup):
        # Without the hint, adaptive execution could still turn this into an unsalted shuffle.
        joined = df.join(F.broadcast(lookup), key, how)
    else:
        joined = salted_join(df, lookup, key, how)
    left_cols = df.columns
    return joined.select(
        *left_cols, *[name for name in joined.columns if name not in left_cols]
    )


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    key: str,
    how: str,
    rows_per_salt: int = ROWS_PER_SALT,
) -> DataFrame:
    """Run a shuffle join that salts each hot key, including null, across several tasks.

    Only the lookup rows of hot keys are replicated. The hot key list is broadcast and holds at most
    ``MAX_HOT_KEYS`` (hash, salt count) pairs. A key cut off by that limit is joined unsalted, and
    has less than ``1 / MAX_HOT_KEYS`` of the rows. The salt is derived from the input partition id
    rather than a random number, so a retried task sends each row to the same shuffle partition.
    """
    key_hash = F.xxhash64(key)
    hot_keys = (
        df.groupBy(key_hash.alias("_key_hash"))
        .count()
        .filter(F.col("count") > rows_per_salt)
        .orderBy(F.desc("count"), "_key_hash")
        .limit(MAX_HOT_KEYS)
        .select(
            "_key_hash",
            F.least(F.ceil(F.col("count") / rows_per_salt), F.lit(MAX_SALTS)).alias(
                "_salts"
            ),
        )
    )

    def with_salt_counts(side: DataFrame) -> DataFrame:
        hashed = side.withColumn("_key_hash", key_hash)
        return hashed.join(F.broadcast(hot_keys), "_key_hash", "left")

    num_salts = F.coalesce("_salts", F.lit(1))
    salted = with_salt_counts(df).select(
        *df.columns, (F.spark_partition_id() % num_salts).alias("_salt")
    )
    replicated = with_salt_counts(lookup).select(
        *lookup.columns, F.explode(F.sequence(F.lit(0), num_salts - 1)).alias("_salt")
    )
    return salted.join(replicated, [key, "_salt"], how).drop("_salt")


def exclude_known_keys(agg_df: DataFrame, known_keys: DataFrame, key: str) -> DataFrame:
    """Return the rows of an aggregated DataFrame whose key is not in the distinct ``known_keys``.

    This avoids an anti join, which the optimizer may push below the aggregation. If the known keys
    were then too large to broadcast, the raw rows would be shuffled by key.

    Both sides have one row per key, so a sort-merge join is forced. Spark would otherwise
    underestimate the size of one column of a wide, compressed table and broadcast millions of keys.
    """
    flagged = known_keys.select(key, F.lit(True).alias("_known")).hint("merge")
    return (
        agg_df.join(flagged, key, "left")
        .filter(F.isnull("_known"))
        .select(*agg_df.columns)
    )


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join with null-safe equality, keeping the key columns of ``left``."""
    aliases = {key: f"_right_{key}" for key in keys}
    condition = [F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()]
    return left.join(right.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )
