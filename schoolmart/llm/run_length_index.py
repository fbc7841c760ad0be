"""A run-length encoded Burrows-Wheeler transform (BWT) with suffix array samples at run ends.

Based on the r-index of Gagie, Navarro and Prezza (2018), and built over a small batch of texts.
Its size is proportional to the number of BWT runs, which stays small for highly repetitive texts.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from schoolmart.llm.arrays import (
    lengths_to_offsets,
    sliding_uint64,
    offsets_to_segment_ids,
    find_run_offsets,
)

# Two ranks and a position must fit into one 63-bit sort key.
_POSITION_BITS = 21
MAX_SYMBOLS = 2**_POSITION_BITS
_END, _SEPARATOR, _FIRST_BYTE = 0, 1, 2


@dataclass(frozen=True)
class RunLengthIndex:
    """An r-index over separator-terminated texts, whose *rows* are the sorted suffixes.

    For each BWT run it stores the first row, the symbol, and the suffix array value of the last
    row. ``entry_rows`` are the rows of the separators.
    """

    run_starts: np.ndarray
    run_symbols: np.ndarray
    end_samples: np.ndarray
    entry_rows: np.ndarray

    @classmethod
    def build(cls, data: np.ndarray, offsets: np.ndarray) -> RunLengthIndex:
        """Index the texts ``data[offsets[i]:offsets[i + 1]]``."""
        symbols = np.insert(
            data.astype(np.int16) + _FIRST_BYTE, offsets[1:], _SEPARATOR
        )
        symbols = np.append(symbols, np.int16(_END))
        if len(symbols) > MAX_SYMBOLS:
            raise ValueError(f"One index holds at most {MAX_SYMBOLS} symbols.")
        suffix_array, rows = _build_suffix_array(symbols)
        bwt = symbols[suffix_array - 1]
        run_offsets = find_run_offsets(bwt)
        return cls(
            run_offsets,
            bwt[run_offsets[:-1]],
            suffix_array[run_offsets[1:] - 1],
            rows[symbols == _SEPARATOR],
        )

    def matching_statistics(
        self, data: np.ndarray, offsets: np.ndarray, limit: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each indexed byte's row and longest common prefix (LCP) with the previous row.

        The LCP is the longest match with any lexicographically smaller suffix, capped at
        ``limit``. All texts are traversed backwards together using the last-to-first (LF) mapping.
        Within a run, the match length grows by one per step. Bytes are only compared at run heads,
        where the previous row changes to a sampled run end.
        """
        symbol_order = np.argsort(self.run_symbols, kind="stable")
        lf_shifts, predecessor_samples = np.empty((2, len(symbol_order)), np.int64)
        lf_shifts[symbol_order] = lengths_to_offsets(
            np.diff(self.run_starts)[symbol_order]
        )[:-1]
        lf_shifts -= self.run_starts[:-1]
        predecessor_samples[symbol_order] = (
            np.roll(self.end_samples[symbol_order], 1) - 1
        )

        rows = self._walk(offsets, lf_shifts)
        run_by_lf_row = np.full(self.run_starts[-1], -1)
        run_by_lf_row[self.run_starts[:-1] + lf_shifts] = np.arange(len(lf_shifts))
        run_ids = run_by_lf_row[rows]
        heads = np.flatnonzero(run_ids >= 0)

        match_ends = offsets[1:][offsets_to_segment_ids(offsets)]
        # Sampled positions include separators; subtract them to get byte offsets into ``data``.
        predecessors = predecessor_samples[run_ids[heads]]
        predecessor_text_ids = np.searchsorted(
            offsets[1:] + np.arange(len(offsets) - 1), predecessors
        )
        predecessors -= predecessor_text_ids
        max_lengths = np.minimum(
            match_ends[heads] - heads, offsets[predecessor_text_ids + 1] - predecessors
        )
        match_ends[heads] = heads + _common_prefix_lengths(
            data, heads, predecessors, max_lengths.clip(max=limit)
        )
        match_ends = np.minimum.accumulate(match_ends[::-1])[::-1]
        return rows, np.minimum(match_ends - np.arange(len(data)), limit)

    def _walk(self, offsets: np.ndarray, lf_shifts: np.ndarray) -> np.ndarray:
        lengths = np.diff(offsets)
        length_order = np.argsort(lengths)
        row = self.entry_rows[length_order]
        position = offsets[1:][length_order]
        rows = np.empty(offsets[-1], np.int64)
        for num_finished in np.bincount(lengths)[:-1].tolist():
            row = row[num_finished:]
            position = position[num_finished:] - 1
            row = row + lf_shifts[self.run_starts[1:].searchsorted(row, "right")]
            rows[position] = row
        return rows


def find_earlier_matches(
    data: np.ndarray, offsets: np.ndarray, ranks: np.ndarray, length: int
) -> np.ndarray:
    """Return the start positions of ``length``-byte windows also found in a lower-ranked text."""
    index = RunLengthIndex.build(data, offsets)
    rows, match_lengths = index.matching_statistics(data, offsets, length)
    rank_by_position = ranks[offsets_to_segment_ids(offsets)]
    rank_by_row = np.full(index.run_starts[-1], np.iinfo(np.int64).max)
    rank_by_row[rows] = rank_by_position
    # Consecutive rows with an LCP of at least ``length`` form an interval with the same prefix.
    is_interval_start = np.ones(len(rank_by_row), bool)
    is_interval_start[rows[match_lengths >= length]] = False
    min_ranks = np.minimum.reduceat(rank_by_row, np.flatnonzero(is_interval_start))
    return np.flatnonzero(
        min_ranks[np.cumsum(is_interval_start)[rows] - 1] < rank_by_position
    )


def _build_suffix_array(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Build the suffix array and its inverse by prefix doubling, re-sorting only tied suffixes."""
    num_symbols, prefix_length = len(symbols), 4
    padded = np.concatenate([symbols, np.zeros(prefix_length, np.int64)])
    keys = np.zeros(num_symbols, np.int64)
    for step in range(prefix_length):
        keys = keys << 9 | padded[step : step + num_symbols]
    suffix_array, ranks = np.empty((2, num_symbols), np.int32)
    rows = positions = np.arange(num_symbols)
    while len(rows):
        packed = np.sort(keys << _POSITION_BITS | positions)
        suffix_array[rows] = positions = packed & (MAX_SYMBOLS - 1)
        group_offsets = find_run_offsets(packed >> _POSITION_BITS)
        group_sizes = np.diff(group_offsets)
        ranks[positions] = group_rank = np.repeat(rows[group_offsets[:-1]], group_sizes)
        is_tied = np.ones(len(rows), bool)
        is_tied[group_offsets[:-1][group_sizes == 1]] = False
        rows = rows[is_tied]
        positions = positions[is_tied]
        keys = group_rank[is_tied] << _POSITION_BITS | ranks[positions + prefix_length]
        prefix_length *= 2
    return suffix_array.astype(np.int64), ranks.astype(np.int64)


def _common_prefix_lengths(
    data: np.ndarray,
    left_starts: np.ndarray,
    right_starts: np.ndarray,
    limits: np.ndarray,
) -> np.ndarray:
    uint64_words = sliding_uint64(data)
    lengths = np.zeros(len(left_starts), np.int64)
    active = np.flatnonzero(limits > 0)
    while len(active):
        diff_bits = (
            uint64_words[left_starts[active] + lengths[active]]
            ^ uint64_words[right_starts[active] + lengths[active]]
        )
        lengths[active] += np.bitwise_count(~diff_bits & (diff_bits - 1)) // 8
        active = active[(diff_bits == 0) & (lengths[active] < limits[active])]
    return np.minimum(lengths, limits)
