"""Cluster near-duplicate texts by the probability Jaccard similarity of weighted word shingles.

1. Compute a :mod:`ProbMinHash <.probminhash>` signature for each text and split it into LSH bands.
   Exact duplicates collapse into one *node*, identified by their smallest id.
2. Nodes with a matching band share a bucket, whose *leader* is its smallest node. Buckets with
   neighbouring leaders are merged into a *neighbourhood*, so a text is shuffled once rather than
   once per band.
3. Verify each neighbourhood exactly in *tiles* of bounded size, each emitting a spanning forest
   rather than all pairs. A large neighbourhood is hash-partitioned into blocks with two different
   seeds, which connects a dense cluster of any size in linear work. Members with too many unique
   shingles to match any other are pruned; these are texts that only share a common passage.
   Members still outside the largest cluster are checked against every block, so no edge is missed.
4. The clusters (``class_id``) are the connected components of the verified edges.

Edge cases: null text is treated as empty, and blank texts are duplicates of each other. A row with
a null ``doc_id`` is never compared, has no cluster and is kept. Rows with the same id are treated
as one document. Each input row produces one output row. Other columns are ignored. Empty input
produces empty output.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from schoolmart import scratch
from schoolmart.llm import probminhash
from schoolmart.llm.arrays import mix64, offsets_to_segment_ids
from schoolmart.llm.buckets import Entries, choose_num_buckets, map_reduce_buckets
from schoolmart.llm.corpus import materialize_join_keys, write_and_reload, text_or_empty
from schoolmart.llm.tasks import Columns, map_groups, map_text_column
from schoolmart.operators.graph import connected_components
from schoolmart.operators.joins import lookup_join

# Per-row overhead added to each text's size, which also bounds the number of texts in a block.
_ROW_BYTES = 512
_WORD_BYTES = 5


@dataclass(frozen=True)
class SimilarityConfig:
    """Near-duplicate matching settings. The default bands miss 1 in 20,000 pairs at the threshold.

    ``block_bytes`` limits how much text is verified together and does not affect the result.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 25
    band_size: int = 5
    block_bytes: int = 3 * 2**20


def find_near_duplicates(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id``, ``class_id`` (the cluster's smallest id), ``class_size`` and ``kept``."""
    spark = documents.sparkSession
    texts = documents.select(
        F.col("doc_id").cast("bigint"), text_or_empty().alias("text")
    )
    texts_with_id = texts.filter(F.col("doc_id").isNotNull())
    path = scratch.new_temp_path(spark, "classes")
    with scratch.scope(spark):
        signatures = write_and_reload(_compute_signatures(texts_with_id, similarity))
        exact_groups = signatures.groupBy("digest", "bytes", "bands")
        nodes = write_and_reload(exact_groups.agg(F.min("doc_id").alias("node")))
        roots = _compute_verified_roots(
            texts_with_id, _assign_neighbourhoods(nodes), similarity
        )
        clusters = _with_class_ids(nodes.select("digest", "node"), roots)
        members = lookup_join(signatures.select("doc_id", "digest"), clusters, "digest")
        members = write_and_reload(members.select("doc_id", "class_id"), path)
    cluster_sizes = members.groupBy("class_id").count().filter("count > 1")
    null_id_rows = texts.filter(F.isnull("doc_id")).select("doc_id")
    return (
        lookup_join(members, cluster_sizes, "class_id")
        .unionByName(null_id_rows, allowMissingColumns=True)
        .select(
            "doc_id",
            "class_id",
            F.coalesce("count", F.lit(1)).alias("class_size"),
            F.col("doc_id").eqNullSafe(F.col("class_id")).alias("kept"),
        )
    )


def drop_near_duplicates(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep exactly one row per cluster, one with the smallest id, preserving all columns."""
    duplicates = find_near_duplicates(documents, similarity).filter("class_size > 1")
    duplicate_ids = materialize_join_keys(
        duplicates.groupBy("doc_id").agg(F.max("kept").alias("kept"))
    )
    rows = documents.select("doc_id", F.struct("*").alias("row"))
    canonical_rows = (
        rows.join(duplicate_ids.filter("kept"), "doc_id", "left_semi")
        .groupBy("doc_id", F.sha2(text_or_empty("row.text"), 256))
        .agg(F.first("row").alias("row"))
    )
    return (
        rows.join(duplicate_ids, "doc_id", "left_anti")
        .select("row.*")
        .union(canonical_rows.select("row.*"))
    )


def _compute_signatures(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    def compute_bands(batch: pa.Array) -> pa.Array:
        shingles = probminhash.build_weighted_shingles(batch, similarity.shingle_words)
        keys = probminhash.compute_band_keys(
            shingles, similarity.bands, similarity.band_size
        )
        return pa.ListArray.from_arrays(
            np.arange(len(keys) + 1) * similarity.bands, keys.ravel()
        )

    return texts.select(
        "doc_id",
        F.unhex(F.sha2("text", 256)).alias("digest"),
        (F.octet_length("text") + _ROW_BYTES).alias("bytes"),
        map_text_column(
            texts.sparkSession, F.col("text"), compute_bands, "array<bigint>"
        ).alias("bands"),
    )


def _assign_neighbourhoods(nodes: DataFrame) -> DataFrame:
    """Return ``hood``, ``node`` and ``bytes``, with each bucket contained in one neighbourhood."""
    node_bands = nodes.select("node", "bytes", F.explode("bands").alias("band"))
    buckets = node_bands.groupBy("band").agg(
        F.min("node").alias("leader"), F.count("*").alias("nodes")
    )
    leaders = write_and_reload(buckets.filter("nodes > 1").drop("nodes"))
    node_leaders = write_and_reload(
        lookup_join(node_bands, leaders, "band", "inner").drop("band").distinct()
    )
    neighbourhoods = node_leaders.groupBy(F.col("node").alias("leader")).agg(
        F.min(node_leaders["leader"]).alias("hood")
    )
    return write_and_reload(
        lookup_join(node_leaders, neighbourhoods, "leader", "inner")
        .drop("leader")
        .distinct()
    )


def _with_class_ids(rows: DataFrame, roots: DataFrame) -> DataFrame:
    joined = rows.join(roots, "node", "left")
    return joined.withColumn("class_id", F.coalesce("root", "node")).drop("root")


def _compute_verified_roots(
    texts: DataFrame, members: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    num_blocks = F.ceil(F.sum("bytes") / similarity.block_bytes).alias("blocks")
    large_neighbourhoods = materialize_join_keys(
        members.groupBy("hood").agg(num_blocks).filter("blocks > 1")
    )
    sized_members = members.join(large_neighbourhoods, "hood", "left")
    hashed_tiles = [
        _make_tile(F.lit(seed), _block("blocks", seed)) for seed in range(2)
    ]
    single_tile = _make_tile(F.lit(0), F.lit(0))
    tiles = F.when(F.isnull("blocks"), F.array(single_tile)).otherwise(
        F.array(*hashed_tiles)
    )
    tiled_members = sized_members.select(
        "hood", "node", F.col("node").alias("class_id"), F.inline(tiles)
    )
    roots = connected_components(
        _verify(texts, tiled_members, similarity), "node", "root"
    )
    if large_neighbourhoods.isEmpty():
        return roots
    candidates = _prune_unmatchable_texts(
        texts, sized_members.filter("blocks > 1"), similarity
    )
    clustered = write_and_reload(_with_class_ids(candidates, roots))
    extra_edges = _verify(
        texts, _build_remaining_tiles(clustered, similarity.block_bytes), similarity
    )
    return (
        roots
        if extra_edges.isEmpty()
        else connected_components(roots.union(extra_edges), "node", "root")
    )


def _prune_unmatchable_texts(
    texts: DataFrame, members: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Drop members whose shared shingle weight, an upper bound on similarity, is below threshold."""
    nodes = members.select(F.col("node").alias("doc_id"), "bytes").distinct()
    num_buckets = choose_num_buckets(
        texts.sparkSession, nodes.agg(F.sum("bytes")).first()[0] // _WORD_BYTES
    )

    def emit_shingles(rows: pa.RecordBatch) -> Entries:
        """Emit each distinct shingle once, with weight 0 if it is already shared in this batch."""
        shingles = probminhash.build_weighted_shingles(
            rows["text"], similarity.shingle_words
        )
        hashes, first_idx, counts = np.unique(
            shingles.hashes, return_index=True, return_counts=True
        )
        return {
            "bucket": mix64(hashes).view(np.int64) % num_buckets,
            "shingle": hashes.view(np.int64),
            "node": rows["doc_id"].to_numpy()[
                offsets_to_segment_ids(shingles.bounds)[first_idx]
            ],
            "weight": shingles.weights[first_idx] * (counts == 1),
        }

    def sum_unique_weights(bucket: int, entries: Entries) -> Columns:
        _, first_idx, counts = np.unique(
            entries["shingle"], return_index=True, return_counts=True
        )
        unique_idx = first_idx[counts == 1]
        node_ids, inverse = np.unique(entries["node"][unique_idx], return_inverse=True)
        return {
            "node": node_ids,
            "weight": np.bincount(inverse, entries["weight"][unique_idx]),
        }

    member_texts = texts.join(materialize_join_keys(nodes), "doc_id", "left_semi")
    entry_types = {"shingle": "bigint", "node": "bigint", "weight": "double"}
    unique_weights = map_reduce_buckets(
        member_texts,
        emit_shingles,
        entry_types,
        sum_unique_weights,
        "node bigint, weight double",
    )
    shared_weights = unique_weights.groupBy("node").agg(
        (1 - F.sum("weight")).alias("shared")
    )
    unmatchable = write_and_reload(
        shared_weights.filter(
            F.col("shared") < similarity.threshold - probminhash.ROUNDING_TOLERANCE
        )
    )
    return members.join(unmatchable, "node", "left_anti")


def _block(num_blocks_col: str, seed: int = 0) -> Column:
    return F.pmod(F.xxhash64("node", F.lit(seed)), F.col(num_blocks_col))


def _make_tile(left: Column, right: Column) -> Column:
    return F.struct(
        left.cast("bigint").alias("one"), right.cast("bigint").alias("other")
    )


def _build_remaining_tiles(members: DataFrame, block_bytes: int) -> DataFrame:
    """Build tiles covering every pair in a neighbourhood, except pairs within its largest cluster.

    Blocks of the largest (``main``) cluster have negative ids; other blocks are numbered from 0.
    """
    cluster_sizes = members.groupBy("hood", "class_id").agg(
        F.sum("bytes").alias("bytes")
    )
    layout = cluster_sizes.groupBy("hood").agg(
        F.max(F.struct("bytes", "class_id"))["class_id"].alias("main"),
        F.ceil(F.max("bytes") / block_bytes).alias("main_blocks"),
        F.ceil((F.sum("bytes") - F.max("bytes")) / block_bytes).alias("other_blocks"),
    )
    in_main_cluster = F.col("class_id") == F.col("main")
    member_block = F.when(in_main_cluster, -1 - _block("main_blocks")).otherwise(
        _block("other_blocks")
    )
    first_paired_block = F.when(in_main_cluster, 0).otherwise(-F.col("main_blocks"))
    tiles = F.transform(
        F.sequence(first_paired_block, F.col("other_blocks") - 1),
        lambda block: _make_tile(
            F.least(member_block, block), F.greatest(member_block, block)
        ),
    )
    joined = members.join(
        materialize_join_keys(layout.filter("other_blocks > 0")), "hood"
    )
    return joined.select("hood", "node", "class_id", F.inline(tiles))


def _verify(
    texts: DataFrame, tiles: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Compare each tile's texts and link each cluster to the smallest cluster id it connects to."""

    def find_edges(tile: pa.Table) -> Columns:
        class_ids = tile["class_id"].to_numpy()
        texts = tile["text"].combine_chunks()
        shingles = probminhash.build_weighted_shingles(texts, similarity.shingle_words)
        # Emit star graphs rather than chains so connected components converges in few iterations.
        roots = class_ids.copy()
        for src, dst in probminhash.find_spanning_edges(
            shingles, class_ids, similarity.threshold
        ):
            roots[roots == max(roots[src], roots[dst])] = min(roots[src], roots[dst])
        return {"node": class_ids[roots < class_ids], "root": roots[roots < class_ids]}

    tile_texts = texts.withColumnRenamed("doc_id", "node").join(
        materialize_join_keys(tiles), "node"
    )
    return write_and_reload(
        map_groups(
            tile_texts, ["hood", "one", "other"], find_edges, "node bigint, root bigint"
        )
    )
