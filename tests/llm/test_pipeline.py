"""Tests for the corpus pipeline, using synthetic documents that exercise each stage."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline
from areascore.distributed import summaries
from areascore.distributed.scratch import materialize
from tests.building import collect_as_dict, table
from tests.llm.samples import (
    VOCABULARY,
    make_documents,
    make_unique_text,
    collect_sorted_tuples,
    with_conflicting_columns,
)

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
FOOTER = "ba deki lomu 17 nape"


@pytest.fixture
def folder(spark, tmp_path):
    table(
        spark, "item_id bigint, text string", [(1, make_unique_text(99, 20))]
    ).write.parquet(f"{tmp_path}/benchmark.parquet")
    return str(tmp_path)


def test_each_stage_drops_expected_documents_with_broadcast_disabled(
    spark, folder, setting, monkeypatch
):
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    monkeypatch.setattr(summaries, "MAX_BYTES", 0)
    texts = {i: f"{make_unique_text(i, 100)}\n{FOOTER}" for i in range(10)}
    texts |= {
        10: None,
        11: "",
        12: "1234",
        13: FOOTER,
        14: f"{make_unique_text(0, 100)} tutu",
        15: f"{make_unique_text(15)} {make_unique_text(99, 20)}",
    }
    rows = [
        (doc_id, text, "xx", None, len(text or "")) for doc_id, text in texts.items()
    ]
    rows += [
        rows[1],
        (16, "Αυτό είναι ένα κείμενο σε άλλη γραφή", None, "a", 36),
        (None, make_unique_text(17), None, None, None),
    ]
    docs = input_df = with_conflicting_columns(table(spark, DOCUMENTS_SCHEMA, rows))

    remaining_ids = [row[0] for row in rows]
    for (_, stage), dropped_ids in zip(
        corpus_pipeline.STAGES, [[10, 11, 12, 16], [13], [1, 14], [15]]
    ):
        docs = materialize(stage(spark, docs, folder))
        for doc_id in dropped_ids:
            remaining_ids.remove(doc_id)
        assert docs.dtypes == input_df.dtypes
        assert sorted(
            (row[0] for row in collect_sorted_tuples(docs, "doc_id")), key=str
        ) == sorted(remaining_ids, key=str)

    expected = [
        *((i, make_unique_text(i, 100), 899, "own row") for i in range(10)),
        (None, make_unique_text(17), None, "own row"),
    ]
    assert collect_sorted_tuples(docs, "doc_id", "text", "n_chars", "row") == expected
    chunks_df = corpus_pipeline.STAGES[-1][1](spark, docs, folder)
    assert {row[0] for row in collect_sorted_tuples(chunks_df, "doc_id")} == set(
        remaining_ids
    )


def test_deduplication_keeps_one_intact_article_for_any_cluster_size(spark, folder):
    rng, rows, expected = random.Random(1), [], {}
    for cluster_size in (2, 7, 8, 50, 5000, *[1] * 8):
        words_per_line = (6, 80, 25, 120, 60)
        article_words = "\n".join(
            make_unique_text(10 * len(rows) + i, num_words)
            for i, num_words in enumerate(words_per_line)
        ).split(" ")
        for copy_index in range(cluster_size):
            words = list(article_words)
            words[rng.randrange(len(words))] += rng.choice(VOCABULARY)
            if not copy_index:
                expected[len(rows)] = " ".join(words)
            rows.append((len(rows), f"{' '.join(words)}\n{FOOTER}"))
    cleaned_df = materialize(
        corpus_pipeline.remove_boilerplate_lines(
            spark, make_documents(spark, rows), folder
        )
    )

    assert (
        collect_as_dict(
            corpus_pipeline.keep_one_of_each_class(spark, cleaned_df, folder),
            "doc_id",
            "text",
        )
        == expected
    )


@pytest.mark.parametrize(
    ("stage", "kept"), [*enumerate([[3], [1, 2, 3], [1, 3], [1, 2, 3], [1, 2, 3]])]
)
def test_every_stage_handles_null_empty_and_very_long_texts(spark, folder, stage, kept):
    rows = [
        (doc_id, text, "xx", None, None)
        for doc_id, text in enumerate([None, "", make_unique_text(1, 100_000)], start=1)
    ]
    result_df = corpus_pipeline.STAGES[stage][1](
        spark, table(spark, DOCUMENTS_SCHEMA, rows), folder
    )

    assert collect_sorted_tuples(result_df.select("doc_id").distinct(), "doc_id") == [
        (doc_id,) for doc_id in kept
    ]


def test_run_packs_documents_that_pass_all_filters(spark, folder):
    texts = [
        make_unique_text(1, 900),
        make_unique_text(1, 900),
        make_unique_text(2),
        f"{make_unique_text(3)} {make_unique_text(99, 20)}",
        "1234",
    ]
    rows = [(doc_id, text, "xx", "a", len(text)) for doc_id, text in enumerate(texts)]
    table(spark, DOCUMENTS_SCHEMA, rows).write.parquet(f"{folder}/documents.parquet")
    totals = (
        corpus_pipeline.run(spark, folder)
        .groupBy("doc_id", "doc_tokens")
        .sum("length")
        .collect()
    )

    assert sorted(
        (doc_id, doc_tokens == packed_tokens)
        for doc_id, doc_tokens, packed_tokens in totals
    ) == [(0, True), (2, True)]


def test_empty_corpus_produces_no_chunks(spark, folder):
    table(spark, DOCUMENTS_SCHEMA, []).write.parquet(f"{folder}/documents.parquet")
    chunks_df = corpus_pipeline.run(spark, folder)

    assert chunks_df.isEmpty() and "sequence_id" in chunks_df.columns
