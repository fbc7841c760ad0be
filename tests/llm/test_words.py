from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from schoolmart.llm.arrays import iter_slices
from schoolmart.llm.words import split_words

TEXTS = st.lists(st.none() | st.text("abAB1éÉ字 ,\n\xa0—。", max_size=60), max_size=6)


@settings(deadline=None)
@given(TEXTS, st.booleans())
def test_word_hashes_are_consistent_and_collision_free(texts, with_punctuation):
    word_pattern = r"[^ \n]+" if with_punctuation else r"\w+"
    expected = [re.findall(word_pattern, (text or "").lower()) for text in texts]
    actual = split_words(pa.array(texts, pa.string()), with_punctuation)
    assert np.diff(actual.bounds).tolist() == list(map(len, expected))
    pairs = set(zip(sum(expected, []), actual.hashes.tolist()))
    assert (
        len(pairs)
        == len({word for word, _ in pairs})
        == len({word_hash for _, word_hash in pairs})
    )


def test_long_words_differing_in_last_character_have_distinct_hashes():
    words = split_words(
        pa.array([f"{'x' * n}a {'x' * n}b" for n in (7, 8, 15, 16, 100_000)])
    )
    assert len(set(words.hashes.tolist())) == 10


def test_slices_cover_every_row_once_and_have_bounded_size():
    texts = pa.array(["x" * 900, None, "", "y" * 5000, *["z"] * 100])
    slices = list(iter_slices(texts, 1000))
    assert [
        row for row_slice in slices for row in range(len(texts))[row_slice]
    ] == list(range(len(texts)))
    assert max(row_slice.stop - row_slice.start for row_slice in slices) <= 16
    assert list(iter_slices(texts[:0])) == []
