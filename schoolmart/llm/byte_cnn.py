"""A small byte-level convolutional text classifier, implemented in NumPy.

Each text is split into overlapping chunks so that every window of ``KERNEL_SIZE`` bytes is fully
contained in a chunk. Bytes are embedded, convolved with learned filters and max-pooled within each
chunk. Max pooling across chunks then captures whether a pattern occurs at all, and mean pooling how
much of the text contains it. A logistic output unit combines both into a probability.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from schoolmart.llm import adam
from schoolmart.llm.arrays import (
    lengths_to_offsets,
    offsets_to_segment_ids,
    ranges,
    sigmoid,
    to_utf8_buffer,
)

CHUNK_BYTES = 132
KERNEL_SIZE = 5
EMBEDDING_SIZE = 8
NUM_FILTERS = 32

_STRIDE = CHUNK_BYTES - KERNEL_SIZE + 1
# This byte never occurs in valid UTF-8, so it is safe for padding texts shorter than a chunk.
_PADDING = 0xFF
_CHUNKS_PER_BATCH = 48
_BATCH_SIZE = 32
_LEARNING_RATE = 0.03
_WEIGHT_DECAY = 1e-4


class ByteCNN(NamedTuple):
    """The model weights, a few kilobytes in total."""

    embedding: np.ndarray
    filters: np.ndarray
    filter_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    @classmethod
    def untrained(cls, rng: np.random.Generator, base_rate: float) -> ByteCNN:
        """Initialise a model with random filters that predicts ``base_rate`` for every text."""
        fan_in = KERNEL_SIZE * EMBEDDING_SIZE
        weights = (
            rng.standard_normal((256, EMBEDDING_SIZE)) * 0.3,
            rng.standard_normal((fan_in, NUM_FILTERS)) / fan_in**0.5,
            np.zeros(NUM_FILTERS),
            np.zeros(2 * NUM_FILTERS),
            np.log([base_rate / (1 - base_rate)]),
        )
        return cls(*(array.astype(np.float32) for array in weights))

    def predict(self, texts: pa.Array) -> np.ndarray:
        """Return the probability of label 1 for each text, without truncating it."""
        chunks, offsets = split_into_chunks(texts)
        max_responses = np.concatenate(
            [responses.max(axis=0) for responses in self._responses(chunks)]
        )
        features = _max_mean_pool(
            np.maximum(max_responses + self.filter_bias, 0), offsets
        )
        return sigmoid(features @ self.output + self.output_bias)

    def gradients(self, texts: pa.Array, labels: np.ndarray) -> ByteCNN:
        """Compute the gradient of the mean cross-entropy loss with respect to every weight."""
        chunks, offsets = split_into_chunks(texts)
        batch_maxima = [
            (r.max(axis=0), r.argmax(axis=0)) for r in self._responses(chunks)
        ]
        max_responses, max_positions = (
            np.concatenate(parts) for parts in zip(*batch_maxima)
        )
        activations = np.maximum(max_responses + self.filter_bias, 0)
        features = _max_mean_pool(activations, offsets)
        grad_logits = (
            sigmoid(features @ self.output + self.output_bias) - labels
        ) / len(labels)

        text_ids = offsets_to_segment_ids(offsets)
        is_max = activations == features[text_ids, :NUM_FILTERS]
        grad_max_pool = (
            is_max
            / np.add.reduceat(is_max, offsets[:-1])[text_ids]
            * self.output[:NUM_FILTERS]
        )
        grad_mean_pool = self.output[NUM_FILTERS:] / np.diff(offsets)[text_ids, None]
        grad_responses = (
            grad_logits[text_ids, None]
            * (grad_max_pool + grad_mean_pool)
            * (activations > 0)
        )

        # Only the argmax windows receive gradient, so accumulate by byte, kernel offset and filter.
        windows = sliding_window_view(chunks, KERNEL_SIZE, axis=1)
        max_windows = windows[np.arange(len(chunks))[:, None], max_positions]
        shape = (256, KERNEL_SIZE, NUM_FILTERS)
        flat_indices = np.ravel_multi_index(
            (max_windows, *np.ogrid[:NUM_FILTERS, :KERNEL_SIZE][::-1]), shape
        )
        grad_sums = np.bincount(
            flat_indices.ravel(), np.repeat(grad_responses, KERNEL_SIZE), np.prod(shape)
        )
        grad_by_byte = grad_sums.reshape(shape)
        filters = self.filters.reshape(KERNEL_SIZE, EMBEDDING_SIZE, NUM_FILTERS)
        return ByteCNN(
            np.einsum("bof,oef->be", grad_by_byte, filters),
            np.einsum("bof,be->oef", grad_by_byte, self.embedding).reshape(
                self.filters.shape
            ),
            grad_responses.sum(axis=0),
            grad_logits @ features,
            grad_logits.sum(keepdims=True),
        )

    def _responses(self, chunks: np.ndarray) -> Iterator[np.ndarray]:
        """Yield the convolution output for each batch of chunks, as (position, chunk, filter)."""
        for start in range(0, len(chunks), _CHUNKS_PER_BATCH):
            batch = chunks[start : start + _CHUNKS_PER_BATCH]
            embedded = self.embedding.take(batch, axis=0).reshape(len(batch), -1)
            windows = sliding_window_view(embedded, len(self.filters), axis=1)[
                :, ::EMBEDDING_SIZE
            ]
            yield windows.swapaxes(0, 1) @ self.filters


def split_into_chunks(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the chunks of all texts (at least one per text) and each text's chunk offsets."""
    data, byte_offsets = to_utf8_buffer(texts)
    lengths = np.diff(byte_offsets)
    last_start = np.maximum(lengths - CHUNK_BYTES, 0)
    chunk_counts = 1 - (-last_start // _STRIDE)
    text_ids = np.repeat(np.arange(len(chunk_counts)), chunk_counts)
    starts = byte_offsets[text_ids] + np.minimum(
        ranges(0, chunk_counts) * _STRIDE, last_start[text_ids]
    )
    chunks = sliding_window_view(np.pad(data, (0, CHUNK_BYTES)), CHUNK_BYTES)[starts]
    short_indices = np.flatnonzero(lengths[text_ids] < CHUNK_BYTES)
    valid_mask = np.arange(CHUNK_BYTES) < lengths[text_ids[short_indices], None]
    chunks[short_indices] = np.where(valid_mask, chunks[short_indices], _PADDING)
    return chunks, lengths_to_offsets(chunk_counts)


def fit(texts: pa.Array, labels: np.ndarray, steps: int, seed: int = 0) -> ByteCNN:
    """Train a model on random mini-batches of untruncated texts."""
    rng = np.random.default_rng(seed)
    model = ByteCNN.untrained(rng, (labels.sum() + 1) / (len(labels) + 2))

    def compute_gradients() -> list[np.ndarray]:
        batch_indices = rng.choice(
            len(labels), min(_BATCH_SIZE, len(labels)), replace=False
        )
        gradients = model.gradients(texts.take(batch_indices), labels[batch_indices])
        return [
            gradient + _WEIGHT_DECAY * weights
            for gradient, weights in zip(gradients, model)
        ]

    if 0 < labels.sum() < len(labels):
        adam.minimise(model, compute_gradients, steps, _LEARNING_RATE)
    return model


def _max_mean_pool(activations: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    sums = np.add.reduceat(activations, offsets[:-1], dtype=np.float64)
    return np.hstack(
        [
            np.maximum.reduceat(activations, offsets[:-1]),
            sums / np.diff(offsets)[:, None],
        ]
    )
