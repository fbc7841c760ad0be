"""Format conversations as training windows within a token budget.

A window consists of ``<s>``, one ``<|turn|>role<|text|>text<|end|>`` line per turn, and ``</s>``.
Control tokens inside a role or text are escaped by inserting one additional backslash after their
first character, so escaping is reversible and all other text is unchanged.

Window boundaries fall between turns and are chosen from prefix sums of the token counts. Each
subsequent window repeats the conversation's first system turn and a few turns of history. The loss
mask covers an assistant turn only in the window where it is new, so it is trained on once. Nothing
is truncated: a turn that exceeds the budget gets its own window, flagged ``over_budget``.

Long conversations are split into segments that are formatted in separate tasks. Segments are based
on the dense rank of the turn numbers, so gaps in the numbering have no effect.

Edge cases: a null role or text is treated as empty. Null turn numbers sort last, and ties are
broken by role and text. Duplicate rows are kept as separate turns. Rows with a null ``conv_id``
form one conversation. Other columns are ignored. Empty input produces empty output.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_left, bisect_right
from collections.abc import Iterable, Iterator
from itertools import accumulate, groupby, islice
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from schoolmart.llm import tokens
from schoolmart.llm.arrays import iter_slices
from schoolmart.llm.corpus import write_and_reload, text_or_empty
from schoolmart.llm.tasks import prepare_arrow_schema
from schoolmart.operators.joins import lookup_join

TOKEN_BUDGET = 1024
HISTORY_TURNS = 2
SEGMENT_TURNS = 512

_OPENING = "<s>\n"
_TURN = "<|turn|>"
_TEXT = "<|text|>"
_END = "<|end|>\n"
_CLOSING = "</s>"
_ASSISTANT_PREFIX = f"{_TURN}assistant{_TEXT}"
_SYSTEM_PREFIX = f"{_TURN}system{_TEXT}"
# Control tokens of this and other chat templates, without their first character.
_AFTER_ANGLE = r"/?s>|\|\w+\|>|/?SYS>>"
_AFTER_BRACKET = r"/?INST\]"
_CONTROL_TOKEN_PATTERN = (
    rf"(<(?=\\*+(?:{_AFTER_ANGLE}))|\[(?=\\*+(?:{_AFTER_BRACKET})))"
)

_WINDOW_SCHEMA = (
    "conv_id bigint, segment bigint, window int, text string, n_tokens int, over_budget boolean,"
    " repeated_turns int, loss_spans array<struct<start:int, end:int>>"
)
_DIGEST_SCHEMA = (
    "conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string,"
    " formatted_chars bigint, n_windows bigint"
)
_ROWS_PER_BATCH = 512


class _Turn(NamedTuple):
    conv_id: int | None
    segment: int
    is_new: bool
    line: str
    tokens: int


def escape(text: Column) -> Column:
    """Escape every control token in a text column."""
    return F.regexp_replace(text, _CONTROL_TOKEN_PATTERN, r"$1\\")


def unescape(text: Column) -> Column:
    """Undo :func:`escape`."""
    return F.regexp_replace(text, _CONTROL_TOKEN_PATTERN + r"\\", "$1")


def format_windows(
    turns: DataFrame,
    tokenizer_path: str | None = None,
    budget: int = TOKEN_BUDGET,
    history_turns: int = HISTORY_TURNS,
) -> DataFrame:
    """Format rows of ``conv_id``, ``turn``, ``role`` and ``text`` as training windows.

    A conversation's windows are ordered by ``segment`` and ``window``. Each has ``text``,
    ``n_tokens``, ``over_budget``, ``repeated_turns`` (the number of leading context turns) and
    ``loss_spans`` (end-exclusive code point offsets).
    """
    spark = turns.sparkSession
    tokenizer_broadcast = spark.sparkContext.broadcast(
        tokens.read_tokenizer_definition(tokenizer_path)
    )
    arrow_schema = prepare_arrow_schema(spark, _WINDOW_SCHEMA)

    def build_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = tokens.encoder_for(tokenizer_broadcast.value)
        overhead_tokens = len(encoder.encode(pa.array([_OPENING, _CLOSING]))[0])
        rows = (
            (
                *key,
                window_index,
                *_render_window(context_turns, new_turns, overhead_tokens, budget),
            )
            for key, segment in groupby(
                _iter_turns_with_token_counts(batches, encoder), itemgetter(0, 1)
            )
            for window_index, (context_turns, new_turns) in enumerate(
                _split_into_windows(segment, budget - overhead_tokens, history_turns)
            )
        )
        return _to_record_batches(rows, arrow_schema)

    line = F.concat(
        F.lit(_TURN),
        escape(F.col("role")),
        F.lit(_TEXT),
        escape(F.col("text")),
        F.lit(_END),
    )
    return (
        _assign_segments(turns, history_turns)
        .repartition("conv_id", "segment")
        .sortWithinPartitions(
            "conv_id", "segment", F.asc_nulls_last("turn"), "role", "text"
        )
        .select("conv_id", "segment", "is_new", line.alias("line"))
        .mapInArrow(build_windows, _WINDOW_SCHEMA)
    )


def parse_windows(windows: DataFrame) -> DataFrame:
    """Add each window's new ``turns`` and its ``loss_text``, parsed from the formatted text."""

    def parse_turn(line: Column) -> Column:
        fields = F.split(F.substring_index(line, _END, 1), rf"\Q{_TEXT}\E")
        return F.struct(
            unescape(fields[0]).alias("role"), unescape(fields[1]).alias("text")
        )

    def extract_span_text(span: Column) -> Column:
        return unescape(F.substr(F.col("text"), span.start + 1, span.end - span.start))

    lines = F.split("text", rf"\Q{_TURN}\E")
    new_lines = F.filter(lines, lambda _, index: index > F.col("repeated_turns"))
    return windows.withColumns(
        {
            "turns": F.transform(new_lines, parse_turn),
            "loss_text": F.array_join(F.transform("loss_spans", extract_span_text), ""),
        }
    )


def compute_transcript_digests(windows: DataFrame) -> DataFrame:
    """Compute per-conversation counts and SHA-256 digests of the windows' turns and loss text.

    These match those of the input if formatting was lossless. Hashing is inherently sequential, so
    a single task streams each conversation's windows without holding them all in memory.
    """
    arrow_schema = prepare_arrow_schema(windows.sparkSession, _DIGEST_SCHEMA)

    def digest_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        groups = groupby(rows, itemgetter("conv_id"))
        return _to_record_batches(
            ((conv_id, *_digest_conversation(group)) for conv_id, group in groups),
            arrow_schema,
        )

    plain_turns = F.transform(
        "turns", lambda turn: F.concat_ws("\n", turn.role, turn.text, F.lit(""))
    )
    sort_cols = ["conv_id", "segment", "window"]
    size_cols = [F.size("turns").alias("turns"), F.length("text").alias("characters")]
    return (
        parse_windows(windows)
        .select(
            *sort_cols,
            *size_cols,
            F.array_join(plain_turns, "").alias("plain"),
            "loss_text",
        )
        .repartition("conv_id")
        .sortWithinPartitions(*sort_cols)
        .mapInArrow(digest_partition, _DIGEST_SCHEMA)
    )


def _assign_segments(turns: DataFrame, history_turns: int) -> DataFrame:
    """Assign each turn to a segment, and copy system and history turns into later segments."""
    df = turns.select(
        F.col("conv_id").cast("bigint"),
        F.col("turn").cast("bigint"),
        text_or_empty("role").alias("role"),
        text_or_empty().alias("text"),
        F.struct(F.col("conv_id").cast("bigint")).alias("conversation"),
    )
    df, turn = _renumber_turns(df), F.col("turn")
    segment_id = F.floor(F.greatest(turn, F.lit(0)) / SEGMENT_TURNS)
    last_segments = df.groupBy("conversation").agg(F.max(segment_id).alias("segment"))
    numbered_turns = df.filter(turn.isNotNull()).withColumn("segment", segment_id)
    assigned_turns = numbered_turns.unionByName(
        lookup_join(df.filter(turn.isNull()), last_segments, "conversation")
    )

    first_system_turns = (
        numbered_turns.filter(F.col("role") == "system")
        .groupBy("conversation")
        .agg(F.min(F.struct("turn", "role", "text")).alias("system"))
    )
    later_segments = numbered_turns.filter(turn >= SEGMENT_TURNS).select(
        "conv_id", "conversation", "segment"
    )
    system_context = (
        lookup_join(
            later_segments.distinct(), first_system_turns, "conversation", "inner"
        )
        .select("conv_id", "conversation", "segment", "system.*")
        .filter(turn < F.col("segment") * SEGMENT_TURNS - history_turns)
    )
    history_context = numbered_turns.filter(
        (turn >= 0) & (turn % SEGMENT_TURNS >= SEGMENT_TURNS - history_turns)
    )
    context_turns = history_context.withColumn("segment", segment_id + 1).unionByName(
        system_context
    )
    return (
        assigned_turns.withColumn("is_new", F.lit(True))
        .unionByName(context_turns.withColumn("is_new", F.lit(False)))
        .drop("conversation")
    )


def _renumber_turns(df: DataFrame) -> DataFrame:
    """Replace ``turn`` with its zero-based dense rank in conversations beyond the first segment.

    Turn numbers are ranked within bounded ranges, so only a conversation's per-range counts are
    shuffled to a single task.
    """
    turn = F.col("turn")
    long_conversations = (
        df.filter(turn >= SEGMENT_TURNS).select("conversation").distinct()
    )
    turn_numbers = df.filter(turn.isNotNull()).select("conversation", "turn")
    turn_numbers = lookup_join(
        turn_numbers, write_and_reload(long_conversations), "conversation", "inner"
    ).distinct()
    turn_numbers = turn_numbers.withColumn(
        "range", F.struct("conversation", F.floor(turn / SEGMENT_TURNS))
    )
    running_count = F.sum("count").over(
        Window.partitionBy("range.conversation").orderBy("range")
    )
    range_counts = turn_numbers.groupBy("range").count()
    offsets = write_and_reload(
        range_counts.select("range", (running_count - F.col("count")).alias("offset"))
    )
    rank = (
        F.col("offset")
        + F.row_number().over(Window.partitionBy("range").orderBy("turn"))
        - 1
    )
    join_key = F.struct("conversation", "turn").alias("place")
    ranks = write_and_reload(
        lookup_join(turn_numbers, offsets, "range").select(join_key, rank.alias("rank"))
    )
    ranked_df = lookup_join(df.select("*", join_key), ranks, "place")
    return ranked_df.withColumn("turn", F.coalesce("rank", "turn")).select(*df.columns)


def _iter_turns_with_token_counts(
    batches: Iterator[pa.RecordBatch], encoder: tokens.Encoder
) -> Iterator[_Turn]:
    for batch in batches:
        for row_slice in iter_slices(batch["line"], tokens.BATCH_BYTES):
            token_counts = np.diff(encoder.encode(batch["line"][row_slice])[1]).tolist()
            yield from map(_Turn, *batch[row_slice].to_pydict().values(), token_counts)


def _split_into_windows(
    segment: Iterator[_Turn], budget: int, history_turns: int
) -> Iterator[tuple[list[_Turn], list[_Turn]]]:
    """Yield the repeated context turns and the new turns of each window."""
    system_turn, turns = None, []
    while batch := list(islice(segment, 2 * SEGMENT_TURNS)):
        previous_turns = turns[max(len(turns) - history_turns, 0) :]
        turns = previous_turns + batch
        token_offsets = [0, *accumulate(turn.tokens for turn in turns)]
        start = len(previous_turns) + sum(not turn.is_new for turn in batch)
        system_turn = system_turn or _find_first_system_turn(turns[:start])
        while start < len(turns):
            remaining_budget = budget - (system_turn.tokens if system_turn else 0)
            # History uses at most half the remaining budget and never displaces the first new turn.
            history_budget = min(
                remaining_budget // 2, remaining_budget - turns[start].tokens
            )
            history_start = max(
                start - history_turns,
                bisect_left(token_offsets, token_offsets[start] - history_budget),
            )
            history = [
                turn for turn in turns[history_start:start] if turn is not system_turn
            ]
            remaining_budget -= sum(turn.tokens for turn in history)
            stop = max(
                start + 1,
                bisect_right(token_offsets, token_offsets[start] + remaining_budget)
                - 1,
            )
            yield ([system_turn] if system_turn else []) + history, turns[start:stop]
            system_turn = system_turn or _find_first_system_turn(turns[start:stop])
            start = stop


def _find_first_system_turn(turns: list[_Turn]) -> _Turn | None:
    return next((turn for turn in turns if turn.line.startswith(_SYSTEM_PREFIX)), None)


def _render_window(
    context_turns: list[_Turn],
    new_turns: list[_Turn],
    overhead_tokens: int,
    budget: int,
) -> tuple:
    turns = context_turns + new_turns
    char_offsets = list(
        accumulate((len(turn.line) for turn in turns), initial=len(_OPENING))
    )
    loss_spans = [
        (
            char_offsets[index] + len(_ASSISTANT_PREFIX),
            char_offsets[index + 1] - len(_END),
        )
        for index, turn in enumerate(new_turns, len(context_turns))
        if turn.line.startswith(_ASSISTANT_PREFIX)
    ]
    text = "".join([_OPENING, *(turn.line for turn in turns), _CLOSING])
    total_tokens = overhead_tokens + sum(turn.tokens for turn in turns)
    return text, total_tokens, total_tokens > budget, len(context_turns), loss_spans


def _digest_conversation(windows: Iterable[dict]) -> tuple:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    num_turns = loss_chars = formatted_chars = num_windows = 0
    for num_windows, window in enumerate(windows, 1):
        turns_hash.update(window["plain"].encode())
        loss_hash.update(window["loss_text"].encode())
        num_turns += window["turns"]
        loss_chars += len(window["loss_text"])
        formatted_chars += window["characters"]
    return (
        num_turns,
        turns_hash.hexdigest(),
        loss_chars,
        loss_hash.hexdigest(),
        formatted_chars,
        num_windows,
    )


def _to_record_batches(
    rows: Iterator[tuple], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    while batch_rows := list(islice(rows, _ROWS_PER_BATCH)):
        yield pa.record_batch(list(zip(*batch_rows)), schema=schema)
