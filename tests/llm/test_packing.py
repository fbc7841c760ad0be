from __future__ import annotations

import zlib
from collections import defaultdict
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from schoolmart.llm import packing, queries, tokens
from schoolmart.llm.genetic import Island, bin_count_lower_bound
from tests.llm.support import documents, generate_text, read_rows
from tests.support import collect_sorted_rows

TOKENIZER = Tokenizer.from_file(tokens.get_default_tokenizer_path())
ENCODER = tokens.Encoder(tokens.read_tokenizer_definition(None))
FRAGMENTS = [*" \n\t\r\xa0 \x85\x1c\0.'sé字🏫1", "  ", "word", "'ll", "<|endoftext|>"]
TEXT = st.text(max_size=30) | st.lists(st.sampled_from(FRAGMENTS), max_size=30).map(
    "".join
)


def ids_of(text):
    return TOKENIZER.encode(text or "", add_special_tokens=False).ids


def assert_sequences_are_gapless(chunks, capacity):
    sequences = defaultdict(list)
    for chunk in chunks:
        sequences[chunk.sequence_id].append((chunk.offset, chunk.length))
    for spans in sequences.values():
        offsets, lengths = zip(*sorted(spans))
        assert list(offsets) == list(accumulate(lengths[:-1], initial=0))
        assert sum(lengths) <= capacity
    return len(sequences)


@settings(deadline=None, max_examples=300)
@given(st.lists(st.none() | TEXT, max_size=4))
def test_encoder_matches_reference_tokenizer(texts):
    ids, offsets = ENCODER.encode(pa.array(texts, pa.string()))
    assert [
        ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])
    ] == list(map(ids_of, texts))


def test_rejects_tokenizer_that_cannot_be_applied_per_word():
    with pytest.raises(ValueError, match="byte-level"):
        tokens.read_tokenizer_definition(
            str(
                Path(tokens.get_default_tokenizer_path()).with_name("word_bpe_49k.json")
            )
        )


@settings(deadline=None)
@given(st.lists(st.integers(1, 20), min_size=1, max_size=40), st.integers(20, 21))
def test_offspring_are_valid_packings_and_respect_lower_bound(sizes, capacity):
    sizes = np.array(sizes)
    island = Island(sizes, capacity, np.random.default_rng(0))
    population = island.evolve([], population=3, births=5)
    for bin_assignment in [
        *population,
        island.cross(population[0], np.arange(len(sizes))),
    ]:
        loads = np.bincount(bin_assignment, sizes)
        assert loads.min() > 0 and loads.max() <= capacity
        assert (
            len(loads)
            >= bin_count_lower_bound(sizes, capacity)
            >= -(-sizes.sum() // capacity)
        )


def test_genetic_search_beats_best_fit_decreasing_on_its_worst_case():
    sizes = np.repeat([51, 27, 26, 23], [6, 6, 6, 12])
    island = Island(sizes, 100, np.random.default_rng(0))
    assert island.evolve([], population=1, births=0)[0].max() + 1 == 11
    assert island.evolve([], population=6, births=600)[0].max() + 1 < 11


def test_packing_preserves_all_tokens_of_edge_case_documents(spark):
    rows = [
        (None, "no id"),
        (1, None),
        (2, ""),
        (3, " a" * 15),
        (4, " a" * 16),
        (5, " a" * 31),
    ]
    rows += [(6, generate_text(6, 20_000)), (7, "same"), (7, "same")]
    rows += [(n, " b" * 4) for n in range(8, 30)]
    chunks_df = packing.tokenize_and_chunk(
        documents(spark, rows, "length", "ids"), capacity=16
    )
    conflicting_columns = {
        name: F.lit(name) for name in ("item", "row", "offset", "pool")
    }
    packed_df = packing.pack_chunks(
        chunks_df.withColumns(conflicting_columns),
        16,
        packing.GeneticSearchConfig(pool_pieces=10),
    )
    chunks = packed_df.collect()
    assert_sequences_are_gapless(chunks, 16)
    assert (
        all(chunk.length == 16 for chunk in chunks if chunk.piece)
        and chunks[0].item == "item"
    )
    ids_by_sequence = {
        row.sequence_id: row.ids for row in packing.build_sequences(packed_df).collect()
    }
    for doc_id, text in rows:
        chunks_by_start = {
            chunk.start: chunk for chunk in chunks if chunk.doc_id == doc_id
        }
        token_slices = [
            np.frombuffer(ids_by_sequence[chunk.sequence_id], "<u4")[chunk.offset :][
                : chunk.length
            ]
            for _, chunk in sorted(chunks_by_start.items())
        ]
        assert np.concatenate(token_slices).tolist() == [*ids_of(text), 2]
    assert sum(chunk.doc_id == 7 for chunk in chunks) == 2


def test_empty_input_returns_no_chunks(spark):
    assert (
        collect_sorted_rows(
            packing.pack_chunks(packing.tokenize_and_chunk(documents(spark, [])))
        )
        == []
    )


def test_sample_data_packing_is_lossless_and_near_lower_bound(spark, medium_data):
    ids_by_doc = {
        row["doc_id"]: [*ids_of(row["text"]), 2]
        for row in read_rows(medium_data, "documents")
    }
    chunks = queries.packed_pieces(spark, medium_data).collect()
    for chunk in chunks:
        expected_ids = np.array(
            ids_by_doc[chunk.doc_id][chunk.start : chunk.start + chunk.length], "<u4"
        )
        assert (len(expected_ids), zlib.crc32(expected_ids)) == (
            chunk.length,
            chunk.ids_crc32,
        )
    lengths = np.array([chunk.length for chunk in chunks])
    assert lengths.sum() == sum(map(len, ids_by_doc.values()))
    assert assert_sequences_are_gapless(chunks, 1024) <= 1.005 * bin_count_lower_bound(
        lengths, 1024
    )
