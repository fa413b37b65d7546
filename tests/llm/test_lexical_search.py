"""Tests for BM25 search against a brute-force Python reference. All texts are synthetic."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from areascore.distributed import summaries
from areascore.llm import queries
from areascore.llm.lexical_search import SearchRules, search_documents
from areascore.llm.postings import term_counts
from tests.building import collect_as_dict
from tests.comparing import assert_same_rows, run_sql
from tests.llm.samples import (
    VOCABULARY,
    make_documents,
    make_unique_text,
    collect_sorted_tuples,
)

RESULT_COLUMNS = ("item_id", "rank", "doc_id", "score")


def count_terms(text: str | None) -> Counter:
    return Counter(re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower()))


def brute_force_search(
    texts: dict[int, str | None], items: dict[int, str | None], k: int = 10
) -> list[tuple]:
    terms_by_doc = {
        doc_id: terms for doc_id, text in texts.items() if (terms := count_terms(text))
    }
    doc_freqs = Counter(term for terms in terms_by_doc.values() for term in terms)
    num_docs = len(terms_by_doc)
    total_length = sum(terms.total() for terms in terms_by_doc.values())

    def compute_bm25(query_terms: Counter, doc_terms: Counter) -> int:
        length_norm = 8 * (10 + 90 * doc_terms.total() * num_docs // total_length)
        idf_by_term = {
            term: math.floor(
                1000 * math.log((2 * num_docs + 2) / (2 * doc_freqs[term] + 1))
            )
            for term in query_terms
        }
        return sum(
            idf * (10**9 * doc_terms[term] // (1000 * doc_terms[term] + length_norm))
            for term, idf in idf_by_term.items()
        )

    rows = []
    for item_id, text in sorted(items.items()):
        ranked = sorted(
            (-compute_bm25(count_terms(text), doc_terms), doc_id)
            for doc_id, doc_terms in terms_by_doc.items()
        )
        rows += [
            (item_id, rank, doc_id, -neg_score)
            for rank, (neg_score, doc_id) in enumerate(ranked[:k], start=1)
            if neg_score
        ]
    return rows


def make_items(spark, rows):
    return make_documents(spark, rows).withColumnRenamed("doc_id", "item_id")


def test_tokenization_splits_and_lowercases_ascii_only(spark):
    texts = {
        1: "Éa éA\x00x_Y\x7f1,5 \N{NO-BREAK SPACE}a–b 🌲 Z z",
        2: "".join(map(chr, range(300))),
        3: "?!",
        4: None,
    }
    counts_df = term_counts(make_documents(spark, texts.items()), "doc_id")

    expected = {
        (doc_id, term): tf
        for doc_id, text in texts.items()
        for term, tf in count_terms(text).items()
    }
    assert collect_as_dict(counts_df.dropna(), ("doc_id", "term"), "tf") == expected
    assert collect_as_dict(counts_df.filter("term IS NULL"), "doc_id", "length") == {
        1: 10,
        2: 4,
    }


@pytest.mark.parametrize("is_small", [True, False])
def test_ranking_matches_brute_force_across_stages_batches_and_shards(
    spark, monkeypatch, is_small
):
    if not is_small:
        monkeypatch.setattr(summaries, "MAX_BYTES", 0)
    rng = random.Random(1)
    zipf_weights = [1 / rank for rank in range(1, 3001)]

    def make_random_text(max_words: int) -> str:
        return " ".join(
            rng.choices(VOCABULARY[:3000], zipf_weights, k=rng.randint(1, max_words))
        )

    texts = {
        i - 50: f"the {make_random_text(30)}" for i in range(1100)
    } | dict.fromkeys(range(2000, 2030), "a tie")
    items = {item_id: make_random_text(12) for item_id in range(25)} | {
        30: "The",
        31: "tie TIE tie",
        32: texts[7],
        33: "unheard",
    }
    rules = SearchRules(bundle_items=8, shard_documents=100)

    result_df = search_documents(
        make_documents(spark, texts.items()),
        make_items(spark, items.items()),
        rules=rules,
    )
    assert collect_sorted_tuples(result_df, *RESULT_COLUMNS) == brute_force_search(
        texts, items
    )


def test_handles_nulls_duplicate_ids_and_long_texts(spark):
    texts = {
        1: None,
        2: "",
        3: "...",
        4: make_unique_text(1, 200_000),
        5: "b a",
        6: "a " * 50_000,
        7: "x" * 100_000,
    }
    items = {1: None, 2: "", 3: "A", 4: make_unique_text(1, 30_000), 5: "x" * 100_000}
    docs = make_documents(
        spark, [*texts.items(), (5, "b a"), (5, "a"), (5, None), (None, "a")]
    )
    items_df = make_items(spark, [*items.items(), (3, "A"), (None, "a")])

    assert collect_sorted_tuples(
        search_documents(docs, items_df, 1, SearchRules(stages=1)), *RESULT_COLUMNS
    ) == brute_force_search(texts, items, 1)


def test_empty_inputs_and_zero_idf_terms_return_no_results(spark):
    docs = make_documents(spark, enumerate(["everywhere"] * 600))
    items_df = make_items(spark, [(1, "everywhere")])

    for inputs in (
        (docs.limit(0), items_df),
        (docs, items_df.limit(0)),
        (docs, items_df),
    ):
        assert search_documents(*inputs, rules=SearchRules(stages=2)).isEmpty()


def test_query_matches_reference_sql(spark, small_dir):
    assert_same_rows(
        queries.ranked_lexical_search(spark, small_dir),
        run_sql(queries.TOP_BM25_SCORES_SQL, small_dir),
    )
