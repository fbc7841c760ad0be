"""Pack documents into as few fixed-length token sequences as possible.

:func:`tokenize_and_chunk` splits documents into token chunks, :func:`pack_chunks` assigns the
chunks to sequences, and :func:`build_sequences` concatenates their token ids.

A full-length chunk forms its own sequence. Shorter chunks are hash-partitioned into pools of
bounded size, each a representative sample of chunk lengths. Each pool is bin-packed by an
island-model genetic algorithm, with one Spark group per island. After each epoch the populations
are materialized, and a shuffle migrates each island's elite to the next island in its ring. The
best packing of each pool is selected.

Edge cases: null text is treated as empty and yields only the EOS token. Every row is packed,
including duplicates and rows with a null id. Other document columns are ignored. Empty input
produces empty output.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from schoolmart import scratch
from schoolmart.llm import tokens
from schoolmart.llm.arrays import lengths_to_offsets, from_utf8_buffer, ranges
from schoolmart.llm.corpus import write_and_reload
from schoolmart.llm.genetic import Island
from schoolmart.llm.tasks import Columns, map_groups, map_batches

SEQUENCE_LENGTH = 1024
EOS_TOKEN_ID = 2

_POPULATION_SCHEMA = (
    "pool bigint, island int, rank int, sizes array<int>, packing array<int>"
)


@dataclass(frozen=True)
class GeneticSearchConfig:
    """Genetic search settings. ``births`` is the number of offspring per island per epoch."""

    pool_pieces: int = 4096
    islands: int = 3
    population: int = 4
    epochs: int = 2
    births: int = 30
    seed: int = 0


def tokenize_and_chunk(
    documents: DataFrame,
    tokenizer_path: str | None = None,
    capacity: int = SEQUENCE_LENGTH,
    eos_token_id: int = EOS_TOKEN_ID,
) -> DataFrame:
    """Tokenize each text, append ``eos_token_id``, and split into chunks of at most ``capacity``.

    Returns ``doc_id``, ``piece``, ``start``, ``length`` and ``ids`` (token ids as little-endian
    uint32). Only a document's first chunk may be shorter than ``capacity``.
    """
    sc = documents.sparkSession.sparkContext
    tokenizer_broadcast = sc.broadcast(tokens.read_tokenizer_definition(tokenizer_path))

    def chunk_batch(batch: pa.RecordBatch) -> Columns:
        ids, offsets = tokens.encoder_for(tokenizer_broadcast.value).encode(
            batch["text"]
        )
        ids = np.insert(ids, offsets[1:], eos_token_id).astype("<u4", copy=False)
        num_full_chunks, remainder = np.divmod(np.diff(offsets), capacity)
        doc_idx = np.repeat(np.arange(len(batch)), num_full_chunks + 1)
        chunk_idx = ranges(0, num_full_chunks + 1)
        end = remainder[doc_idx] + 1 + chunk_idx * capacity
        start = np.maximum(end - capacity, 0)
        return {
            "doc_id": batch["doc_id"].take(doc_idx),
            "piece": chunk_idx,
            "start": start,
            "length": end - start,
            "ids": from_utf8_buffer(
                ids.view(np.uint8), 4 * lengths_to_offsets(end - start)
            ),
        }

    return map_batches(
        documents.select(F.col("doc_id").cast("bigint"), "text"),
        chunk_batch,
        "doc_id bigint, piece int, start bigint, length bigint, ids binary",
        tokens.BATCH_BYTES,
    )


def pack_chunks(
    chunks: DataFrame,
    capacity: int = SEQUENCE_LENGTH,
    config: GeneticSearchConfig = GeneticSearchConfig(),
) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to chunks with a ``length`` from 1 to ``capacity``.

    Chunks in a sequence are contiguous from offset 0. All other columns pass through.
    """
    spark = chunks.sparkSession
    row = F.struct(
        *[chunks[f"`{name}`"] for name in chunks.drop("sequence_id", "offset").columns]
    )
    # Materialize the generated ids so they stay stable across task retries.
    items = write_and_reload(
        chunks.select(row.alias("row"), F.monotonically_increasing_id().alias("item"))
    )
    is_short = F.col("row.length") < capacity
    path = scratch.new_temp_path(spark, "places")
    with scratch.scope(spark):
        sizes = items.filter(is_short).select(
            "item", F.col("row.length").cast("int").alias("size")
        )
        placements = write_and_reload(_assign_placements(sizes, capacity, config), path)
    short_chunks = items.filter(is_short).join(placements.hint("shuffle_hash"), "item")
    full_chunks = items.filter(~is_short).select(
        "row.*",
        F.col("item").alias("sequence_id"),
        F.lit(0).cast("bigint").alias("offset"),
    )
    return short_chunks.select("row.*", "sequence_id", "offset").union(full_chunks)


def build_sequences(packed_chunks: DataFrame) -> DataFrame:
    """Return one row per sequence with its ``ids`` and its chunks' ``doc_ids`` and ``offsets``."""
    sorted_chunks = F.array_sort(F.collect_list(F.struct("offset", "doc_id", "ids")))
    concatenated_ids = F.aggregate(
        "parts.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    return (
        packed_chunks.groupBy("sequence_id")
        .agg(sorted_chunks.alias("parts"))
        .select(
            "sequence_id",
            concatenated_ids.alias("ids"),
            F.col("parts.doc_id").alias("doc_ids"),
            F.col("parts.offset").alias("offsets"),
        )
    )


def _assign_placements(
    items: DataFrame, capacity: int, config: GeneticSearchConfig
) -> DataFrame:
    num_pools = max(1, math.ceil(items.count() / config.pool_pieces))
    pools = write_and_reload(
        items.groupBy(F.pmod(F.xxhash64("item"), F.lit(num_pools)).alias("pool"))
        .agg(F.sort_array(F.collect_list(F.struct("size", "item"))).alias("members"))
        .select(
            "pool",
            F.col("members.size").alias("sizes"),
            F.col("members.item").alias("items"),
        )
    )
    epoch_input = pools.select(
        "pool",
        F.explode(F.sequence(F.lit(0), F.lit(config.islands - 1))).alias("island"),
        "sizes",
        F.lit(None).cast("array<int>").alias("packing"),
    )
    for epoch in range(config.epochs):
        populations = write_and_reload(
            _run_epoch(epoch_input, num_pools, capacity, config, epoch)
        )
        elites = populations.filter("rank = 0")
        migrants = elites.withColumn("island", (F.col("island") + 1) % config.islands)
        epoch_input = populations.unionByName(migrants)
    best_packings = elites.groupBy("pool").agg(
        F.min_by("packing", F.struct(F.array_max("packing"), "island")).alias("packing")
    )
    schema = "item bigint, sequence_id bigint, offset bigint"
    return map_groups(
        pools.join(best_packings, "pool"), ["pool"], _assign_offsets, schema
    )


def _run_epoch(
    populations: DataFrame,
    num_pools: int,
    capacity: int,
    config: GeneticSearchConfig,
    epoch: int,
) -> DataFrame:
    def evolve_island(group: pa.Table) -> Columns:
        pool_id = group["pool"][0].as_py()
        island_id = group["island"][0].as_py()
        sizes = group["sizes"].drop_null()[0].values.to_numpy()
        packings = [
            packing.values.to_numpy() for packing in group["packing"].drop_null()
        ]
        rng = np.random.default_rng([config.seed, pool_id, island_id, epoch])
        evolved = Island(sizes, capacity, rng).evolve(
            sorted(packings, key=np.ndarray.tobytes), config.population, config.births
        )
        return {
            "pool": [pool_id] * len(evolved),
            "island": [island_id] * len(evolved),
            "rank": range(len(evolved)),
            "sizes": [sizes] + [None] * (len(evolved) - 1),
            "packing": evolved,
        }

    # Populations are small but CPU-intensive, so partition by workload rather than by data size.
    parallelism = populations.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(
        min(2 * parallelism, num_pools * config.islands), num_pools // 64
    )
    keys = ["pool", "island"]
    return map_groups(
        populations.repartition(num_partitions, *keys),
        keys,
        evolve_island,
        _POPULATION_SCHEMA,
    )


def _assign_offsets(pool: pa.Table) -> Columns:
    """Compute each item's offset and ``sequence_id``, the id of the first item in its sequence."""
    items, sizes, bins = (
        pool[name][0].values.to_numpy() for name in ("items", "sizes", "packing")
    )
    order = np.argsort(bins, kind="stable")
    bin_starts = lengths_to_offsets(np.bincount(bins))[bins[order]]
    pool_offsets = lengths_to_offsets(sizes[order])[:-1]
    return {
        "item": items[order],
        "sequence_id": items[order][bin_starts],
        "offset": pool_offsets - pool_offsets[bin_starts],
    }
