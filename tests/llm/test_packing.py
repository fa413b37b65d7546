"""Tests for sequence packing: lossless token ID round trips, and cutting patterns checked against known optima."""

from __future__ import annotations

import os
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from areascore.llm import queries
from areascore.llm.cutting_stock import solve_cutting_stock
from areascore.llm.packing import assemble_sequences, pack_documents
from areascore.llm.tokenizing import CachingEncoder
from tests.building import collect_as_dict
from tests.llm.samples import make_documents, make_unique_text

FRAGMENTS = [
    *"aZ9 .,'\n\t\r<é語🌲\u00a0\u2028\x00",
    "  ",
    "\n\n",
    "'s",
    "'ll",
    "the",
    "...",
    "<|endoftext|>",
]


def get_tokenizer_path(filename: str = queries.TOKENIZER_FILE) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], filename)


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_file(get_tokenizer_path())
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]


@pytest.fixture(scope="module", params=[queries.TOKENIZER_FILE, "word_bpe_49k.json"])
def encoders(request):
    tokenizer_json = Path(get_tokenizer_path(request.param)).read_text(encoding="utf-8")
    return CachingEncoder(tokenizer_json), Tokenizer.from_str(tokenizer_json)


def validate_sequence_lengths(chunks: list, capacity: int) -> list[int]:
    """Assert that sequence IDs and offsets are contiguous and no sequence exceeds capacity, then return the lengths."""
    lengths = defaultdict(int)
    for chunk in sorted(
        chunks, key=lambda chunk: (chunk["sequence_id"], chunk["offset"])
    ):
        assert chunk["offset"] == lengths[chunk["sequence_id"]] and chunk["length"] > 0
        lengths[chunk["sequence_id"]] += chunk["length"]
    assert (
        list(lengths) == list(range(len(lengths))) and max(lengths.values()) <= capacity
    )
    return list(lengths.values())


@given(
    st.lists(
        st.none() | st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join),
        min_size=1,
        max_size=4,
    )
)
@example(texts=["\n\n", "a"])
@settings(deadline=None, max_examples=300)
def test_per_word_encoding_matches_full_text_encoding(encoders, texts):
    encoder, tokenizer = encoders
    ids, counts = encoder.encode(pa.array(["skipped", *texts], pa.string())[1:])
    expected = [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]

    assert [
        token_ids.tolist() for token_ids in np.split(ids, np.cumsum(counts)[:-1])
    ] == expected


@given(
    st.dictionaries(
        st.integers(1, 40), st.integers(1, 10) | st.integers(1, 10**11), max_size=12
    )
)
@settings(deadline=None)
def test_patterns_cover_the_histogram_exactly(histogram):
    covered = Counter()
    for length_counts, num_sequences in solve_cutting_stock(histogram, 40):
        assert (
            sum(length * count for length, count in length_counts.items()) <= 40
            and num_sequences > 0
        )
        covered.update(
            {length: count * num_sequences for length, count in length_counts.items()}
        )

    assert covered == histogram


def test_column_generation_reaches_the_optimum_that_best_fit_misses():
    # Best fit needs 1100 sequences. The optimum is 600 sequences of 51 + 26 + 23 and 300 of 27 + 27 + 23 + 23.
    patterns = solve_cutting_stock({51: 600, 27: 600, 26: 600, 23: 1200}, 100)

    assert sum(pattern.sequences for pattern in patterns) == 900


def test_packed_sequences_round_trip_every_document(spark, ids_of):
    rows = [
        *((i, make_unique_text(i, i % 37)) for i in range(150)),
        (150, None),
        (151, make_unique_text(1, 30_000)),
        (None, "é 🌲\n"),
    ]
    packed_df = pack_documents(
        make_documents(spark, rows), get_tokenizer_path(), capacity=64
    )
    chunks = packed_df.orderBy("start").collect()
    sequences = collect_as_dict(
        assemble_sequences(packed_df, capacity=64), "sequence_id", "ids"
    )

    restored = defaultdict(list)
    for chunk in chunks:
        assert chunk["start"] == len(restored[chunk["doc_id"]])
        ids = np.frombuffer(sequences[chunk["sequence_id"]], "<u4")
        restored[chunk["doc_id"]] += ids[
            chunk["offset"] : chunk["offset"] + chunk["length"]
        ].tolist()
    assert restored == {doc_id: ids_of(text) for doc_id, text in rows}
    for sequence_id, length in enumerate(validate_sequence_lengths(chunks, 64)):
        assert len(sequences[sequence_id]) == 4 * (
            length if length.bit_count() == 1 else 64
        )


def test_documents_just_over_half_capacity_are_split_instead_of_padded(spark, ids_of):
    text = "a" + " a" * 31
    docs = make_documents(spark, [(7, text)] * 64)
    chunks = (
        pack_documents(docs, get_tokenizer_path(), capacity=64)
        .orderBy("sequence_id", "offset")
        .collect()
    )

    assert validate_sequence_lengths(chunks, 64) == [64] * 33
    assert (
        np.frombuffer(b"".join(chunk["ids"] for chunk in chunks), "<u4").tolist()
        == ids_of(text) * 64
    )
    assert (
        validate_sequence_lengths(
            pack_documents(docs, get_tokenizer_path(), 64, max_padding=1).collect(), 64
        )
        == [33] * 64
    )
    assert pack_documents(docs.limit(0), get_tokenizer_path()).isEmpty()


def test_query_returns_correct_checksums_with_low_padding_and_few_splits(
    spark, small_dir, ids_of
):
    tokens_by_doc = {
        row["doc_id"]: ids_of(row["text"])
        for row in queries.read_table(spark, small_dir, "documents").collect()
    }
    chunks = queries.sequence_packing(spark, small_dir).collect()

    for chunk in chunks:
        token_ids = tokens_by_doc[chunk["doc_id"]]
        assert chunk["doc_tokens"] == len(token_ids)
        assert chunk["ids_crc32"] == zlib.crc32(
            np.array(token_ids[chunk["start"] :][: chunk["length"]], "<u4").tobytes()
        )
    lengths = validate_sequence_lengths(chunks, 1024)
    assert (
        sum(lengths)
        == sum(map(len, tokens_by_doc.values()))
        >= 0.99 * 1024 * len(lengths)
    )
    assert len(chunks) <= 1.03 * sum(
        -(-len(token_ids) // 1024) for token_ids in tokens_by_doc.values()
    )
