"""Exact substring deduplication: remove every *window* that also occurs in a lower-id document.

A window is ``length`` consecutive UTF-8 bytes of one document. A corpus does not fit in a single
index, so it is sharded such that identical windows are always co-located:

1. A window's *anchor* is its minimizer: the substring of about half its length with the smallest
   hash. Anchors are shuffled instead of texts to find those shared by multiple documents.
2. Only the regions around shared anchors are extracted as *segments* (``pieces``). The shard key
   is the location of the anchors' first occurrence in the corpus, which co-locates a passage with
   its variants.
3. Oversized shards are repartitioned by anchor and, if necessary, by individual window.
4. The distinct segments of each shard are loaded into a :mod:`run-length index
   <.run_length_index>`, whose matching statistics identify windows found in an earlier document.

Hashes are only used for partitioning; duplicates are confirmed by comparing bytes.

Edge cases: null text is treated as empty. Rows with a null ``doc_id`` are not compared with any
other row, and rows with the same id are not compared with each other. Every input row produces one
output row. Input columns named like an output column are overwritten; all others pass through.
"""

from __future__ import annotations

import math
from functools import partial, reduce
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from schoolmart import scratch
from schoolmart.llm import arrays
from schoolmart.llm.arrays import (
    lengths_to_offsets,
    mix64,
    ranges,
    find_run_offsets,
    to_utf8_buffer,
)
from schoolmart.llm.buckets import Entries, choose_num_buckets, map_reduce_buckets
from schoolmart.llm.corpus import materialize_join_keys, write_and_reload, text_or_empty
from schoolmart.llm.run_length_index import find_earlier_matches
from schoolmart.llm.tasks import Columns, map_groups, map_batches, map_text_column
from schoolmart.operators.joins import lookup_join

WINDOW_BYTES = 50
SHARD_BYTES = 2**20

_INDEX_BYTES = 2**18
_PIECE_WINDOWS = 1024
# An anchor is a hot key if it occurs at least ``_CROWDED`` times in a 1-in-``_SAMPLED`` document
# sample. Hot keys are not grouped, to avoid skew.
_SAMPLED = 256
_CROWDED = 16
_MAX_CROWDED = 1_000_000

_ANCHOR_TYPES = {"key": "int", "doc_id": "bigint", "start": "int", "windows": "int"}
_PIECES = "doc_id bigint, text_key bigint, start int, shard bigint, text binary"
_SPANS = "array<struct<start:int, end:int>>"


class _WindowRuns(NamedTuple):
    """Runs of consecutive windows: row index, start offset, window count and key of each run."""

    row: np.ndarray
    start: np.ndarray
    windows: np.ndarray
    key: np.ndarray


def remove_duplicate_substrings(
    documents: DataFrame, length: int = WINDOW_BYTES, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Add ``removed`` (maximal duplicate byte ranges of ``text``) and ``kept`` (remaining bytes).

    ``kept`` is binary because a range may end inside a multi-byte character. ``shard_bytes``
    limits the distinct bytes indexed together and does not affect the result.
    """
    if not 8 <= length < shard_bytes <= SHARD_BYTES:
        raise ValueError(f"Need 8 <= length < shard_bytes <= {SHARD_BYTES}.")
    spark = documents.sparkSession
    doc_id = F.col("doc_id").cast("bigint")
    text_key = F.xxhash64(text_or_empty())
    texts = documents.filter(doc_id.isNotNull()).select(
        doc_id, text_key.alias("text_key"), "text"
    )

    path = scratch.new_temp_path(spark, "repeats")
    with scratch.scope(spark):
        segments = _extract_shared_segments(
            texts, write_and_reload(_find_shared_runs(texts, length)), length
        )
        removal_spans = write_and_reload(
            _find_removal_spans(
                _split_oversized_shards(segments, length, shard_bytes), length
            ),
            path,
        )

    passthrough_df = documents.drop("removed", "kept")
    keyed_df = passthrough_df.select(
        doc_id, text_key.alias("text_key"), F.struct("*").alias("row")
    )
    joined_df = keyed_df.join(
        removal_spans.hint("shuffle_hash"), ["doc_id", "text_key"], "left"
    )
    has_duplicates = F.col("marks").isNotNull()
    text = text_or_empty("row.text")
    result_type = f"struct<removed:{_SPANS}, kept:binary>"
    result_col = map_text_column(
        spark, F.when(has_duplicates, text), _remove_spans, result_type, F.col("marks")
    )
    return joined_df.withColumn("cut", result_col).select(
        "row.*",
        "cut.removed",
        F.when(has_duplicates, F.col("cut.kept"))
        .otherwise(text.cast("binary"))
        .alias("kept"),
    )


def _get_anchor_length(length: int) -> int:
    return max(8, length // 16 * 8)


def _split_by_anchor(
    data: np.ndarray, offsets: np.ndarray, length: int, anchor: int
) -> _WindowRuns:
    """Split each text's windows into runs that share an anchor, keyed by the anchor's hash."""
    uint64_words = arrays.sliding_uint64(
        np.concatenate([data, np.zeros(length, np.uint8)])
    ).copy()
    num_candidates = length - anchor + 1
    min_hashes = np.zeros(len(data) + num_candidates - 1, np.uint64)
    for offset in (*range(0, anchor - 8, 8), anchor - 8):
        min_hashes += uint64_words[offset : offset + len(min_hashes)]
        min_hashes *= arrays.GOLDEN_GAMMA
    covered = 1
    while step := min(covered, num_candidates - covered):
        min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
        covered += step

    window_ends = np.maximum(offsets[1:] - length + 1, offsets[:-1])
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[
        np.concatenate([find_run_offsets(min_hashes), offsets, window_ends])
    ] = True
    boundaries = np.flatnonzero(is_boundary)
    row = np.searchsorted(offsets, boundaries[:-1], "right") - 1
    in_bounds = boundaries[:-1] < window_ends[row]
    row = row[in_bounds]
    starts = boundaries[:-1][in_bounds]
    keys = mix64(min_hashes[starts]).view(np.int64)
    return _WindowRuns(row, starts - offsets[row], np.diff(boundaries)[in_bounds], keys)


def _find_shared_runs(texts: DataFrame, length: int) -> DataFrame:
    """Collect each document's window runs (``stretches``) whose anchor may occur in another one."""

    def extract_anchor_keys(rows: pa.RecordBatch) -> Columns:
        return {
            "key": _split_by_anchor(
                *to_utf8_buffer(rows["text"]), length, _get_anchor_length(length)
            ).key
        }

    sample = texts.filter(F.pmod(F.xxhash64("doc_id"), F.lit(_SAMPLED)) == 0).select(
        "text"
    )
    counts = write_and_reload(
        map_batches(sample, extract_anchor_keys, "key bigint").groupBy("key").count()
    )
    estimated_anchors = _SAMPLED * (counts.agg(F.sum("count")).first()[0] or 0)
    frequent = counts.filter(F.col("count") >= _CROWDED).orderBy(F.desc("count"), "key")
    hot_keys = frequent.limit(_MAX_CROWDED).toArrow()["key"].to_numpy()

    partition_fn = partial(
        _partition_anchors,
        length=length,
        buckets=choose_num_buckets(texts.sparkSession, estimated_anchors),
        crowded=texts.sparkSession.sparkContext.broadcast(np.sort(hot_keys)),
    )
    schema = "doc_id bigint, start int, windows int, shard bigint"
    return (
        map_reduce_buckets(
            texts.select("doc_id", "text"),
            partition_fn,
            _ANCHOR_TYPES,
            _filter_shared_anchors,
            schema,
        )
        .repartition("doc_id")
        .groupBy("doc_id")
        .agg(F.collect_list(F.struct("start", "windows", "shard")).alias("stretches"))
    )


def _partition_anchors(
    rows: pa.RecordBatch, length: int, buckets: int, crowded: Broadcast
) -> Entries:
    """Hash-partition anchors, spreading hot keys (``crowded``) over negative buckets by doc id."""
    runs = _split_by_anchor(
        *to_utf8_buffer(rows["text"]), length, _get_anchor_length(length)
    )
    doc_ids = rows["doc_id"].to_numpy()[runs.row]
    bucket = (runs.key >> 32) % buckets
    if len(crowded.value):
        nearest_hot_key = crowded.value.take(
            crowded.value.searchsorted(runs.key), mode="clip"
        )
        is_hot = nearest_hot_key == runs.key
        bucket[is_hot] = -1 - mix64(doc_ids[is_hot]).view(np.int64) % buckets
    return {
        "bucket": bucket,
        "key": runs.key.astype(np.int32),
        "doc_id": doc_ids,
        "start": runs.start.astype(np.int32),
        "windows": runs.windows.astype(np.int32),
    }


def _filter_shared_anchors(bucket: int, anchors: Entries) -> Columns:
    """Keep anchors found in multiple documents and shard them by their first occurrence.

    Hot keys (negative buckets) are all kept and are sharded by key instead.
    """
    key, doc_id, start, windows = anchors.values()
    if bucket < 0:
        selected = slice(None)
        shard = mix64(key.astype(np.int64))
    else:
        order = np.argsort(key)
        group_offsets = find_run_offsets(key[order])
        group_ids = arrays.offsets_to_segment_ids(group_offsets)
        sorted_doc_ids = doc_id[order]
        first_doc_id = np.minimum.reduceat(sorted_doc_ids, group_offsets[:-1])[
            group_ids
        ]
        is_shared = (
            first_doc_id
            < np.maximum.reduceat(sorted_doc_ids, group_offsets[:-1])[group_ids]
        )
        first_starts = np.where(
            sorted_doc_ids == first_doc_id, start[order], np.iinfo(np.int32).max
        )
        block_index = (
            np.minimum.reduceat(first_starts, group_offsets[:-1])[group_ids[is_shared]]
            // _PIECE_WINDOWS
        )
        selected = order[is_shared]
        shard = mix64(mix64(first_doc_id[is_shared]) + block_index.astype(np.uint64))
    return {
        "doc_id": doc_id[selected],
        "start": start[selected],
        "windows": windows[selected],
        "shard": shard.view(np.int64),
    }


def _extract_shared_segments(
    texts: DataFrame, shared: DataFrame, length: int
) -> DataFrame:
    """Extract the shared runs as text segments, merging adjacent runs in the same shard."""

    def extract_segments(rows: pa.RecordBatch) -> Columns:
        row = rows["stretches"].value_parent_indices().to_numpy()
        start, windows, shard = (
            field.to_numpy() for field in rows["stretches"].flatten().flatten()
        )
        order = np.argsort(row << 32 | start)
        start = start[order]
        windows = windows[order]
        shard = shard[order]
        group_starts = find_run_offsets(
            row, shard, start - lengths_to_offsets(windows)[:-1]
        )[:-1]
        merged_runs = _WindowRuns(
            row[group_starts],
            start[group_starts],
            np.add.reduceat(windows, group_starts),
            shard[group_starts],
        )
        return _runs_to_segments(rows, merged_runs, length)

    joined_df = texts.join(shared.hint("shuffle_hash"), "doc_id").withColumn(
        "start", F.lit(0)
    )
    return write_and_reload(map_batches(joined_df, extract_segments, _PIECES))


def _runs_to_segments(rows: pa.RecordBatch, runs: _WindowRuns, length: int) -> Columns:
    data, offsets = to_utf8_buffer(rows["text"])
    # Rows with a duplicate id are joined to each other's runs, which may extend past their own text.
    available = np.diff(offsets)[runs.row] - length + 1 - runs.start
    windows = np.minimum(runs.windows, available).clip(min=0)
    segment_counts = -(-windows // _PIECE_WINDOWS)
    run_index = np.repeat(np.arange(len(segment_counts)), segment_counts)
    offset_in_run = ranges(0, segment_counts) * _PIECE_WINDOWS
    row = runs.row[run_index]
    start = runs.start[run_index] + offset_in_run
    sizes = np.minimum(windows[run_index] - offset_in_run, _PIECE_WINDOWS) + length - 1
    return {
        "doc_id": rows["doc_id"].take(row),
        "text_key": rows["text_key"].take(row),
        "start": rows["start"].to_numpy()[row] + start,
        "shard": runs.key[run_index],
        "text": arrays.from_utf8_buffer(
            data[ranges(offsets[row] + start, sizes)], lengths_to_offsets(sizes)
        ),
    }


def _segment_by_anchor(rows: pa.RecordBatch, length: int, anchor: int) -> Columns:
    return _runs_to_segments(
        rows, _split_by_anchor(*to_utf8_buffer(rows["text"]), length, anchor), length
    )


def _split_oversized_shards(
    pieces: DataFrame, length: int, shard_bytes: int
) -> DataFrame:
    """Repartition oversized shards, each as a whole so that identical windows stay co-located."""
    within_limit_dfs = []
    for anchor in (_get_anchor_length(length), length):
        segment_sizes = pieces.select(
            "shard", F.xxhash64("text"), F.length("text").alias("bytes")
        )
        shard_sizes = (
            segment_sizes.distinct().groupBy("shard").agg(F.sum("bytes").alias("bytes"))
        )
        oversized = materialize_join_keys(
            shard_sizes.filter(F.col("bytes") > shard_bytes).select("shard")
        )
        if oversized.isEmpty():
            break
        within_limit_dfs.append(pieces.join(oversized, "shard", "left_anti"))
        split_fn = partial(_segment_by_anchor, length=length, anchor=anchor)
        segments_to_split = pieces.join(oversized, "shard", "left_semi")
        pieces = write_and_reload(
            map_batches(segments_to_split, split_fn, _PIECES, arrays.SLICE_BYTES // 16)
        )
    return reduce(DataFrame.unionByName, within_limit_dfs, pieces)


def _find_removal_spans(pieces: DataFrame, length: int) -> DataFrame:
    """Return the byte ranges to remove from each affected document. Ranges may overlap."""
    segment_key = F.unhex(
        F.sha2(F.concat(F.hex("shard").cast("binary"), "text"), 256)
    ).alias("piece")
    num_groups = math.ceil(
        (pieces.agg(F.sum(F.length("text"))).first()[0] or 1) / _INDEX_BYTES / 2
    )
    distinct_segments = (
        pieces.groupBy("shard", "text")
        .agg(F.min("doc_id").alias("first_id"))
        .select("*", segment_key, F.pmod("shard", F.lit(num_groups)).alias("group"))
    )
    schema = f"piece binary, first_id bigint, spans {_SPANS}"
    matches = write_and_reload(
        map_groups(
            distinct_segments,
            ["group"],
            partial(_find_duplicate_spans, length=length),
            schema,
        )
    )

    size = F.length("text").alias("size")
    occurrences = pieces.select("doc_id", "text_key", "start", size, segment_key)
    full_span = F.array(F.struct(F.lit(0).alias("start"), F.col("size").alias("end")))
    spans = F.when(F.col("doc_id") > F.col("first_id"), full_span).otherwise(
        F.col("spans")
    )
    document_span = F.struct(
        *[
            (F.col("start") + F.col("span")[field]).alias(field)
            for field in ("start", "end")
        ]
    )
    return (
        lookup_join(occurrences, matches, "piece", "inner")
        .withColumn("span", F.explode(spans))
        .groupBy("doc_id", "text_key")
        .agg(F.collect_list(document_span).alias("marks"))
    )


def _find_duplicate_spans(pieces: pa.Table, length: int) -> Columns:
    """Index a group of shards in batches and return each segment's duplicate byte ranges."""
    pieces = pieces.sort_by("shard")
    data, offsets = to_utf8_buffer(pieces["text"].combine_chunks())
    ranks = pieces["first_id"].to_numpy()
    shard_offsets = find_run_offsets(pieces["shard"].to_numpy())
    match_positions = []
    for first, stop in pairwise(
        shard_offsets[find_run_offsets(offsets[shard_offsets[:-1]] // _INDEX_BYTES)]
    ):
        base_offset = offsets[first]
        batch = (
            data[base_offset : offsets[stop]],
            offsets[first : stop + 1] - base_offset,
        )
        match_positions.append(
            base_offset + find_earlier_matches(*batch, ranks[first:stop], length)
        )
    starts = np.concatenate(match_positions)
    run_offsets = find_run_offsets(starts - np.arange(len(starts)))
    starts, ends = starts[run_offsets[:-1]], starts[run_offsets[1:] - 1] + length
    row = np.searchsorted(offsets, starts, "right") - 1
    spans = _build_span_lists(
        row, starts - offsets[row], ends - offsets[row], len(pieces)
    )
    return {"piece": pieces["piece"], "first_id": ranks, "spans": spans}


def _build_span_lists(
    row: np.ndarray, starts: np.ndarray, ends: np.ndarray, rows: int
) -> pa.Array:
    spans = pa.StructArray.from_arrays(
        [starts.astype(np.int32), ends.astype(np.int32)], ["start", "end"]
    )
    return pa.ListArray.from_arrays(np.searchsorted(row, np.arange(rows + 1)), spans)


def _remove_spans(texts: pa.Array, marks: pa.Array) -> pa.Array:
    data, offsets = to_utf8_buffer(texts)
    row = marks.value_parent_indices().to_numpy()
    # Pack the row index into the high bits so that one sort can merge the ranges of all texts.
    starts, ends = (
        np.sort(row << 32 | field.to_numpy()) for field in marks.flatten().flatten()
    )
    is_span_start = np.ones(len(row), bool)
    is_span_start[1:] = starts[1:] > ends[:-1]
    row = row[is_span_start]
    starts = starts[is_span_start] - (row << 32)
    ends = ends[np.roll(is_span_start, -1)] - (row << 32)

    removed_lengths = np.bincount(row, ends - starts, len(texts)).astype(np.int64)
    remaining = np.delete(data, ranges(offsets[row] + starts, ends - starts))
    deduplicated = arrays.from_utf8_buffer(
        remaining, offsets - lengths_to_offsets(removed_lengths)
    )
    spans = _build_span_lists(row, starts, ends, len(texts))
    return pa.StructArray.from_arrays([spans, deduplicated], ["removed", "kept"])
