"""Tokenise texts into arrays of word hashes.

A word is a lowercased run of letters and digits. Every non-ASCII character counts as a letter,
except for the punctuation and spaces of the Latin-1, general and CJK punctuation blocks.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from schoolmart.llm.arrays import (
    GOLDEN_GAMMA,
    lengths_to_offsets,
    mix64,
    sliding_uint64,
    ranges,
    to_utf8_buffer,
)

_IS_LETTER = bytes(byte > 127 or chr(byte).isalnum() for byte in range(256))
_PREFIX_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)
# UTF-8 lead byte, maximum second byte and length of U+0080-00BF, U+2000-207F and U+3000-303F.
_PUNCTUATION_BLOCKS = ((0xC2, 0xBF, 2), (0xE2, 0x81, 3), (0xE3, 0x80, 3))


class Words(NamedTuple):
    """Flattened words of a batch of texts: hashes, 8-byte prefixes and per-text offsets."""

    hashes: np.ndarray
    heads: np.ndarray
    bounds: np.ndarray

    def stems(self, length: int) -> np.ndarray:
        """Hash the first ``length`` bytes (at most eight) of each word."""
        return mix64(self.heads & _PREFIX_MASKS[length])


def split_words(texts: pa.Array, with_punctuation: bool = False) -> Words:
    """Split each text into words and hash them. A null text yields no words.

    If ``with_punctuation`` is set, only spaces and ASCII control characters delimit words.
    """
    lowercased = pc.utf8_lower(texts.cast(pa.string()).fill_null(""))
    data, text_offsets = to_utf8_buffer(
        pc.binary_join_element_wise(lowercased, "", " ")
    )
    in_word = data > 0x20 if with_punctuation else _build_letter_mask(data)
    boundaries = np.flatnonzero(np.diff(in_word, prepend=False))
    starts = boundaries[::2]
    lengths = boundaries[1::2] - boundaries[::2]

    windows = sliding_uint64(data)
    prefixes = windows[starts] & _PREFIX_MASKS[np.minimum(lengths, 8)]
    hashes = mix64(prefixes)
    long_words = np.flatnonzero(lengths > 8)
    chunk_counts = (lengths[long_words] - 1) // 8
    word_ids = np.repeat(long_words, chunk_counts)
    offsets = 8 * ranges(1, chunk_counts)
    chunks = (
        windows[starts[word_ids] + offsets]
        & _PREFIX_MASKS[np.minimum(lengths[word_ids] - offsets, 8)]
    )
    hashes[long_words] += np.add.reduceat(
        mix64(chunks + offsets.view(np.uint64) * GOLDEN_GAMMA),
        lengths_to_offsets(chunk_counts)[:-1],
    )
    return Words(hashes, prefixes, np.searchsorted(starts, text_offsets))


def _build_letter_mask(data: np.ndarray) -> np.ndarray:
    is_letter = np.frombuffer(bytearray(data).translate(_IS_LETTER), bool)
    for lead_byte, max_second_byte, length in _PUNCTUATION_BLOCKS:
        matches = np.flatnonzero(data == lead_byte)
        matches = matches[data[matches + 1] <= max_second_byte]
        is_letter[matches[:, None] + np.arange(length)] = False
    return is_letter
