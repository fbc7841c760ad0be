"""Encode texts to token ids with a byte-level BPE tokenizer from the ``tokenizers`` library.

These tokenizers never merge a visible character with the whitespace that follows it. Texts are
therefore split at those boundaries, and each distinct chunk (usually one word) is tokenized once
and cached. The ids are identical to those from tokenizing the whole text.
"""

from __future__ import annotations

import functools
import os

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer, pre_tokenizers

from schoolmart.llm.arrays import (
    lengths_to_offsets,
    from_utf8_buffer,
    ranges,
    to_utf8_buffer,
)

BATCH_BYTES = 6 * 2**20
_MAX_CACHE_BYTES = 10 * 2**20
_CHUNKS_PER_CALL = 256


def get_default_tokenizer_path() -> str:
    """Return the path of ``byte_bpe_50k.json`` in the ``TOKENIZER_DIR`` directory."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def read_tokenizer_definition(path: str | None) -> str:
    """Load a tokenizer, check that :class:`Encoder` supports it, and serialize it for broadcast."""
    tokenizer = Tokenizer.from_file(path or get_default_tokenizer_path())
    pre_tokenizer = tokenizer.pre_tokenizer
    is_byte_level = (
        isinstance(pre_tokenizer, pre_tokenizers.ByteLevel) and pre_tokenizer.use_regex
    )
    if (
        not is_byte_level
        or pre_tokenizer.add_prefix_space
        or tokenizer.normalizer is not None
    ):
        raise ValueError(
            "Need a byte-level BPE tokenizer without normalizer or prefix space."
        )
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer.to_str()


@functools.lru_cache(maxsize=1)
def encoder_for(definition: str) -> Encoder:
    """Return the per-process encoder, so that its cache is shared across tasks."""
    return Encoder(definition)


class Encoder:
    """Tokenizes texts, caching the token ids of the first 10 MiB of distinct chunks."""

    def __init__(self, definition: str) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        vocabulary = self._tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = [
            len(token) for token in vocabulary
        ]
        self._chunks = pa.array([], pa.binary())
        self._ids = np.zeros(0, np.uint32)
        self._counts = np.zeros(0, np.int32)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids, without special tokens, and the per-text offsets."""
        data, text_offsets = to_utf8_buffer(texts)
        split_points = _find_safe_split_points(data, text_offsets)
        num_cached = len(self._chunks)
        # Dictionary codes are assigned in order of first appearance, so cached chunks keep theirs.
        dict_encoded = pa.concat_arrays(
            [self._chunks, from_utf8_buffer(data, split_points)]
        ).dictionary_encode()
        new_ids, new_counts = self._tokenize(dict_encoded.dictionary[num_cached:])
        ids = np.concatenate([self._ids, new_ids])
        counts = np.concatenate([self._counts, new_counts])
        if self._chunks.nbytes < _MAX_CACHE_BYTES:
            self._chunks, self._ids, self._counts = dict_encoded.dictionary, ids, counts

        codes = dict_encoded.indices.to_numpy()[num_cached:]
        lengths = counts[codes]
        token_offsets = lengths_to_offsets(lengths)[
            np.searchsorted(split_points, text_offsets)
        ]
        return ids[ranges(lengths_to_offsets(counts)[codes], lengths)], token_offsets

    def _tokenize(self, chunks: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        id_batches = [np.zeros(0, np.uint32)]
        words = chunks.cast(pa.string()).to_numpy(zero_copy_only=False).tolist()
        for start in range(0, len(words), _CHUNKS_PER_CALL):
            (encoding,) = self._tokenizer.encode_batch_fast(
                [words[start : start + _CHUNKS_PER_CALL]],
                is_pretokenized=True,
                add_special_tokens=False,
            )
            id_batches.append(np.array(encoding.ids, np.uint32))
        ids = np.concatenate(id_batches)
        token_offsets = np.searchsorted(
            lengths_to_offsets(self._token_bytes[ids]), to_utf8_buffer(chunks)[1]
        )
        return ids, np.diff(token_offsets).astype(np.int32)


def _find_safe_split_points(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return the offsets of text boundaries and of spaces or newlines after a visible character."""
    is_visible = (data > 0x20) & (data < 0x7F)
    # No character from U+00C0 to U+07FF is whitespace.
    is_visible[1:] |= (data[:-1] >= 0xC3) & (data[:-1] <= 0xDF)
    is_split_point = np.zeros(len(data) + 1, bool)
    is_split_point[1:-1] = is_visible[:-1] & ((data[1:] == 0x20) | (data[1:] == 0x0A))
    is_split_point[text_offsets] = True
    return np.flatnonzero(is_split_point)
