"""Tests for vectorized text processing against Python string operations."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from areascore.llm.shingles import shingle_sets
from areascore.llm.tables import bounded_sample
from areascore.llm.text import SPACE, CharacterBatch, decode_texts, iter_batch_slices
from tests.llm.samples import collect_sorted_tuples

TEXTS_STRATEGY = st.lists(
    st.none() | st.text("abAB éÉ\n\u00a0語🌲.", max_size=30), min_size=1, max_size=6
)


@given(TEXTS_STRATEGY)
@settings(deadline=None)
def test_word_hashes_match_iff_words_are_equal_ignoring_case(texts):
    characters = CharacterBatch.of(pa.array(texts, pa.string()))
    words = characters.words(characters.kinds != SPACE)
    expected = [
        (text_index, word)
        for text_index, text in enumerate(texts)
        for word in (text or "").lower().split()
    ]

    assert words.owners.tolist() == [text_index for text_index, _ in expected]
    pairs = {
        (word, word_hash)
        for (_, word), word_hash in zip(expected, words.hashes.tolist())
    }
    assert len(pairs) == len(dict(pairs)) == len(set(words.hashes.tolist()))


@given(TEXTS_STRATEGY)
@settings(deadline=None)
def test_shingle_overlaps_match_python_set_intersections(texts):
    tokenized_texts = [(text or "").lower().split() for text in texts]
    expected_sets = [
        {tuple(words[i : i + 2]) for i in range(max(len(words) - 1, 1))}
        for words in tokenized_texts
    ]
    actual_sets = shingle_sets(pa.array(texts, pa.string()), 2)

    assert actual_sets.sizes.tolist() == [len(shingles) for shingles in expected_sets]
    expected_overlaps = [
        [len(left & right) for right in expected_sets] for left in expected_sets
    ]
    assert np.array_equal(
        np.triu(actual_sets.overlaps(slice(None), slice(None)), 1),
        np.triu(expected_overlaps, 1),
    )


def test_batch_slices_cover_all_texts_without_splitting_them():
    texts = pa.array(["aa", None, "b" * 50, "cc", "dd", "", "", ""])

    assert [
        (batch_slice.start, batch_slice.stop)
        for batch_slice in iter_batch_slices(texts, 4, 3)
    ] == [(0, 2), (2, 3), (3, 6), (6, 8)]


def test_invalid_utf8_bytes_are_replaced():
    assert decode_texts(pa.array([b"a\xffb", None]).view(pa.string())) == [
        "a\ufffdb",
        "",
    ]


def test_sample_is_bounded_and_independent_of_partitioning(spark):
    sample = collect_sorted_tuples(bounded_sample(spark.range(5000), 50), "id")

    assert len(sample) == 50 and sample[-1] > (4000,)
    assert (
        collect_sorted_tuples(
            bounded_sample(spark.range(5000).repartition(3), 50), "id"
        )
        == sample
    )
