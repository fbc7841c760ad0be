"""Incremental exact deduplication of a corpus ingested in batches.

Two texts are duplicates if they are identical after removing ASCII whitespace. Each ingested batch
becomes an immutable :class:`Snapshot` with binary fuse filters over the 64-bit digests of the texts
it introduced. A new batch's digests are probed against those filters; only matches are joined to
the snapshot's texts on the digest and compared byte by byte. Digests that repeat within the new
batch are grouped by their bytes separately. A digest match alone never marks a duplicate, and only
the texts of these duplicate candidates are ever grouped.

Edge cases: null text is treated as empty, and all blank texts are duplicates. A null ``doc_id``
sorts last. Every input row, including a repeated row, produces one output row and counts toward its
group size. Columns other than ``doc_id`` and ``text`` are ignored. Empty input gives empty output.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from schoolmart import scratch
from schoolmart.llm.binary_fuse import BinaryFuseFilter
from schoolmart.llm.corpus import (
    materialize_join_keys,
    shuffle_partitions,
    doc_id_sort_key,
    write_and_reload,
    text_or_empty,
)
from schoolmart.llm.tasks import Columns, map_groups, distribute_library
from schoolmart.operators.joins import lookup_join
from schoolmart.sources import files

KEYS_PER_FILTER = 1_000_000
_WHITE_SPACE = " \t\n\x0b\x0c\r"


@dataclass(frozen=True)
class Snapshot:
    """An ingested batch: its ``documents``, which must not change, and its index directory."""

    documents: DataFrame
    folder: str

    def members(self) -> DataFrame:
        """Return one row per document. Duplicates share the same ``digest`` and ``class_id``."""
        return self._table("members")

    def screen(self, digests: DataFrame) -> DataFrame:
        """Return the subset of the distinct ``digests`` that may be in this snapshot.

        Filters are sharded by digest and cogrouped with the digests, so none is broadcast. If the
        batch is much larger than the snapshot, each filter is replicated across several groups.
        """
        distribute_library(digests.sparkSession)
        filters = self._table("filters")
        shards = (filters.select("shards").first() or [1])[0]
        replicas = max(1, math.ceil(digests.count() / shards / KEYS_PER_FILTER))
        target_shards = F.sequence("shard", F.lit(shards * replicas - 1), F.lit(shards))
        replicated_filters = filters.withColumn("shard", F.explode(target_shards))
        sharded_digests = digests.select("digest", _shard_id(shards * replicas))
        cogrouped = sharded_digests.groupBy("shard").cogroup(
            replicated_filters.groupBy("shard")
        )
        return cogrouped.applyInArrow(_probe_filters, "digest bigint")

    def buckets(self, digests: DataFrame) -> DataFrame:
        """Return ``digest``, ``body`` and ``class_id`` of the snapshot texts with these digests."""
        representatives = self.members().filter("founder").join(digests, "digest")
        lookup_keys = materialize_join_keys(
            representatives.select("id", F.col("digest").alias("wanted")).distinct()
        )
        texts = _select_id_and_text(self.documents).join(lookup_keys, "id")
        matches = _compute_digests(texts).filter(F.col("digest") == F.col("wanted"))
        return matches.select("digest", "body", F.col("id").alias("class_id"))

    def _table(self, name: str) -> DataFrame:
        return self.documents.sparkSession.read.parquet(files.join(self.folder, name))


def remove_whitespace(text: Column) -> Column:
    """Remove spaces, tabs, line feeds, vertical tabs, form feeds and carriage returns."""
    return reduce(lambda acc, char: F.replace(acc, F.lit(char)), _WHITE_SPACE, text)


def ingest(
    batch: DataFrame, prior_snapshots: Sequence[Snapshot], index_dir: str
) -> Snapshot:
    """Match a batch against itself and ``prior_snapshots``, and index it in a new ``index_dir``."""
    documents = _select_id_and_text(batch)
    with scratch.scope(batch.sparkSession):
        hashed_docs = write_and_reload(_compute_digests(documents).drop("body"))
        digests = write_and_reload(hashed_docs.groupBy("digest").count())
        filter_hits = [
            write_and_reload(snapshot.screen(digests)) for snapshot in prior_snapshots
        ]
        candidate_digests = reduce(
            DataFrame.union, filter_hits, digests.filter("count > 1").select("digest")
        )
        candidate_ids = materialize_join_keys(
            lookup_join(
                hashed_docs, candidate_digests.distinct(), "digest", "left_semi"
            ).select("id")
        )
        candidates = write_and_reload(
            _compute_digests(documents.join(candidate_ids, "id", "left_semi"))
        )
        prior_buckets = [
            snapshot.buckets(hits)
            for snapshot, hits in zip(prior_snapshots, filter_hits)
        ]
        unique_docs = hashed_docs.join(candidate_ids, "id", "left_anti").withColumns(
            {"class_id": F.col("id"), "founder": F.lit(True)}
        )
        members = write_and_reload(
            unique_docs.unionByName(
                _assign_duplicate_classes(candidates, prior_buckets)
            ),
            files.join(index_dir, "members"),
        )
        write_and_reload(
            _build_sharded_filters(members.filter("founder")),
            files.join(index_dir, "filters"),
        )
    return Snapshot(batch, index_dir)


def group_duplicates(snapshots: Sequence[Snapshot]) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` per document.

    In each duplicate group the text with the most characters is kept, regardless of its batch.
    Ties are broken by the smallest id.
    """
    members = reduce(
        DataFrame.unionByName, [snapshot.members() for snapshot in snapshots]
    )
    members = members.withColumn("copies", F.concat_ws(":", "digest", "class_id"))
    groups = members.groupBy("copies").agg(
        F.min(F.struct(-F.col("characters"), "id", "doc_id")).alias("best"),
        F.count("*").alias("group_size"),
    )
    joined = lookup_join(members, groups.filter("group_size > 1"), "copies")
    is_unique = F.col("best").isNull()
    return joined.select(
        "doc_id",
        F.when(is_unique, F.col("doc_id"))
        .otherwise(F.col("best.doc_id"))
        .alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
        (is_unique | (F.col("id") == F.col("best.id"))).alias("kept"),
        "text_sha256",
    )


def find_exact_duplicates(documents: DataFrame, num_batches: int = 2) -> DataFrame:
    """Ingest a whole table in consecutive id ranges and apply :func:`group_duplicates`.

    The result does not depend on ``num_batches``.
    """
    min_id, max_id = documents.agg(F.min("doc_id"), F.max("doc_id")).first()
    batches = [documents]
    if min_id is not None and num_batches > 1:
        bounds = [
            min_id + (max_id - min_id) * i // num_batches for i in range(num_batches)
        ]
        doc_id = F.col("doc_id")
        batches = [
            documents.filter((doc_id >= start) & (doc_id < end))
            for start, end in pairwise(bounds)
        ]
        batches.append(documents.filter((doc_id >= bounds[-1]) | doc_id.isNull()))
    snapshots: list[Snapshot] = []
    for batch in batches:
        snapshots.append(
            ingest(
                batch, snapshots, scratch.new_temp_path(batch.sparkSession, "snapshot")
            )
        )
    return group_duplicates(snapshots)


def drop_copies(documents: DataFrame) -> DataFrame:
    """Deduplicate by text, keeping exactly one row, with all its columns, per duplicate group."""
    duplicates = write_and_reload(
        find_exact_duplicates(documents).filter("group_size > 1")
    )
    duplicate_ids = materialize_join_keys(
        duplicates.select(doc_id_sort_key().alias("id"))
    )
    rows = documents.select(doc_id_sort_key().alias("id"), F.struct("*").alias("row"))
    text = text_or_empty("row.text")
    # Ids are not necessarily unique, so rows in duplicate groups are also keyed by text hash.
    candidates = rows.join(duplicate_ids, "id", "left_semi").withColumn(
        "text_sha256", F.sha2(remove_whitespace(text), 256)
    )
    dropped_keys = materialize_join_keys(
        duplicates.filter(~F.col("kept")).select(
            doc_id_sort_key().alias("id"), "text_sha256"
        )
    )
    deduplicated = (
        candidates.join(dropped_keys, ["id", "text_sha256"], "left_anti")
        .groupBy("id", "text_sha256")
        .agg(F.max_by("row", F.struct(F.length(text), text)).alias("row"))
    )
    return (
        rows.join(duplicate_ids, "id", "left_anti")
        .select("row.*")
        .union(deduplicated.select("row.*"))
    )


def _select_id_and_text(documents: DataFrame) -> DataFrame:
    return documents.select(
        "doc_id", doc_id_sort_key().alias("id"), text_or_empty().alias("text")
    )


def _digest(body: Column) -> Column:
    return F.xxhash64(body)


def _compute_digests(documents: DataFrame) -> DataFrame:
    normalized = documents.withColumns(
        {
            "characters": F.length("text"),
            "body": remove_whitespace(F.col("text")).cast("binary"),
        }
    )
    digest_columns = {
        "digest": _digest(F.col("body")),
        "text_sha256": F.sha2("body", 256),
    }
    return normalized.withColumns(digest_columns).drop("text")


def _assign_duplicate_classes(
    candidates: DataFrame, prior_buckets: Sequence[DataFrame]
) -> DataFrame:
    """Set ``class_id`` from a matching prior text, or else to the batch's smallest matching id."""
    classes = candidates.groupBy("digest", "body").agg(F.min("id").alias("first_id"))
    if prior_buckets:
        buckets = reduce(DataFrame.union, prior_buckets).distinct()
        classes = classes.join(buckets, ["digest", "body"], "left")
    else:
        classes = classes.withColumn("class_id", F.lit(None).cast("bigint"))
    joined = lookup_join(candidates, classes.drop("digest"), "body", "inner")
    class_columns = {
        "founder": F.col("class_id").isNull() & (F.col("id") == F.col("first_id")),
        "class_id": F.coalesce("class_id", "first_id"),
    }
    return joined.withColumns(class_columns).drop("body", "first_id")


def _shard_id(shards: int) -> Column:
    return F.pmod("digest", F.lit(shards)).alias("shard")


def _build_sharded_filters(representatives: DataFrame) -> DataFrame:
    min_shards = math.ceil(representatives.count() / KEYS_PER_FILTER)
    shards = max(min_shards, shuffle_partitions(representatives.sparkSession))
    digests = (
        representatives.select("digest").distinct().select("digest", _shard_id(shards))
    )
    schema = "shard bigint, seed int, segment_length int, table binary"
    return map_groups(digests, ["shard"], _build_filter, schema).withColumn(
        "shards", F.lit(shards)
    )


def _build_filter(digests: pa.Table) -> Columns:
    fuse_filter = BinaryFuseFilter.build(digests["digest"].to_numpy())
    return {
        "shard": digests["shard"][:1],
        "seed": [fuse_filter.seed],
        "segment_length": [fuse_filter.segment_length],
        "table": [fuse_filter.table.tobytes()],
    }


def _probe_filters(digests: pa.Table, filters: pa.Table) -> pa.Table:
    keys = digests["digest"].to_numpy()
    is_hit = np.zeros(len(keys), bool)
    for row in filters.to_pylist():
        table = np.frombuffer(row["table"], np.uint16)
        is_hit |= BinaryFuseFilter(
            row["seed"], row["segment_length"], table
        ).might_contain(keys)
    return pa.table({"digest": keys[is_hit]})
