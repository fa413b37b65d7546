"""Tests for removing lines that match recurring templates. All bylines and footers are synthetic."""

from __future__ import annotations

import random
from collections import defaultdict

from areascore.llm import queries
from areascore.llm.line_templates import (
    TemplateRules,
    drop_recurring_lines,
    find_recurring_lines,
)
from tests.building import collect_as_dict
from tests.llm.samples import (
    VOCABULARY,
    make_documents,
    make_unique_text,
    collect_sorted_tuples,
)

RULES = TemplateRules(min_documents=4)


def test_variable_fields_become_wildcards_even_with_frequent_values(spark):
    days = ["Monday"] * 5 + ["Tuesday"] * 4 + ["Friday"] * 3
    page_template = (
        "Posted by {} on {} in the news\n{}\n  Page {} of\t{}. \nThe end {}y"
    )
    rows = [
        (
            i,
            page_template.format(
                VOCABULARY[i], day, make_unique_text(i), i, i + 9, i * "x"
            ),
        )
        for i, day in enumerate(days)
    ]
    templates_df = (
        find_recurring_lines(make_documents(spark, rows), RULES)
        .groupBy("template", "line_no", "documents")
        .count()
    )

    assert collect_sorted_tuples(
        templates_df, "template", "line_no", "documents", "count"
    ) == [
        ("Page <*> of <*>", 2, 12, 12),
        ("Posted by <*> on <*> in the news", 0, 12, 12),
    ]


def test_template_removal_requires_min_distinct_documents(spark):
    texts = [
        f"Accept all cookies\n{make_unique_text(i)}\n\nAccept all cookies\n{i} | {i + 1}"
        for i in range(4)
    ]
    texts += [f"{make_unique_text(i)}\nSeen three times" for i in range(4, 7)]
    texts += [f"It was {make_unique_text(i, 8)}" for i in range(7, 20)]
    texts += [f"{make_unique_text(30)}\n{make_unique_text(31)}"] * 10
    texts += ["A refrain\n" * 10]
    cleaned_df = drop_recurring_lines(make_documents(spark, enumerate(texts)), RULES)

    expected = {i: (text, 0) for i, text in enumerate(texts)}
    expected |= {i: (f"{make_unique_text(i)}\n\n{i} | {i + 1}", 2) for i in range(4)}
    expected |= {i: (make_unique_text(i), 1) for i in (5, 6)}
    assert collect_as_dict(cleaned_df, "doc_id", ("text", "lines_dropped")) == expected


def test_duplicate_line_is_kept_only_in_first_document(spark):
    shared_lines = [
        (make_unique_text(100), 2),
        (make_unique_text(101), 3),
        (make_unique_text(102), 30),
        ("All rights reserved.", 7),
        ("Share this", 2),
    ]
    rows = [(None, f"Share\tthis \n{make_unique_text(99)}")]
    expected = {None: (make_unique_text(99), 1)}
    for line, num_docs in shared_lines:
        for occurrence in range(num_docs):
            doc_id = len(rows)
            rows.append((doc_id, f"{make_unique_text(doc_id)}\n{line}"))
            expected[doc_id] = (
                (make_unique_text(doc_id), 1) if occurrence else (rows[-1][1], 0)
            )

    assert (
        collect_as_dict(
            drop_recurring_lines(make_documents(spark, rows)),
            "doc_id",
            ("text", "lines_dropped"),
        )
        == expected
    )


def test_shared_line_is_kept_in_near_duplicates_and_dropped_from_unrelated_document(
    spark,
):
    near_duplicates = [
        f"{make_unique_text(1)}\n{make_unique_text(2)}\n{make_unique_text(3)} {word}"
        for word in VOCABULARY[:6]
    ]
    texts = [
        *near_duplicates,
        near_duplicates[0],
        f"{make_unique_text(4)}\n{make_unique_text(2)}",
    ]
    cleaned_df = drop_recurring_lines(make_documents(spark, enumerate(texts)))

    assert collect_as_dict(cleaned_df, "doc_id", "text") == dict(
        enumerate([*texts[:-1], make_unique_text(4)])
    )


def test_sentences_differing_only_in_numbers_are_not_deduplicated(spark):
    sentences = [
        "The population was 88,431 in 2020.",
        "The population was 5,200 in 2010.",
    ]
    texts = {
        i: f"{make_unique_text(i)}\n{sentence}" for i, sentence in enumerate(sentences)
    }

    assert (
        collect_as_dict(
            drop_recurring_lines(make_documents(spark, texts.items())), "doc_id", "text"
        )
        == texts
    )


def test_query_matches_python_reference_on_known_duplicate_clusters(spark, tmp_path):
    rng = random.Random(1)
    shared_lines = [
        make_unique_text(1000 + i, num_words)
        for i, num_words in enumerate([4, 40, 6, 9, 35, 5, 12, 31])
    ]
    rows = []
    for cluster_id in range(30):
        sampled_lines = [
            line
            for i, line in enumerate(shared_lines)
            if rng.random() < 0.6 / (1 + i / 2)
        ]
        lines = [
            make_unique_text(cluster_id, 5),
            make_unique_text(100 + cluster_id, 150),
            *sampled_lines,
            make_unique_text(200 + cluster_id, 150),
        ]
        rows += [
            (cluster_id, [*lines, VOCABULARY[len(rows) + copy_index]])
            for copy_index in range(rng.choice([1, 1, 2, 9, 20]))
        ]
    rng.shuffle(rows)
    clusters_by_line = defaultdict(list)
    for cluster_id, lines in rows:
        for line in lines:
            clusters_by_line[line].append(cluster_id)

    def should_keep(line: str, cluster_id: int) -> bool:
        return clusters_by_line[line][0] == cluster_id and (
            len(set(clusters_by_line[line])) < 8 or len(line.split()) >= 30
        )

    make_documents(
        spark, enumerate("\n".join(lines) for _, lines in rows)
    ).write.parquet(f"{tmp_path}/documents.parquet")
    expected = [
        "\n".join(line for line in lines if should_keep(line, cluster_id))
        for cluster_id, lines in rows
    ]
    assert collect_as_dict(
        queries.line_dedup(spark, str(tmp_path)), "doc_id", "text"
    ) == dict(enumerate(expected))
    assert not any(shared_lines[0] in text for text in expected) and any(
        shared_lines[1] in text for text in expected
    )


def test_handles_edge_case_rows_and_preserves_columns(spark):
    passage = make_unique_text(1, 20_000)
    a, b, c = sorted(make_unique_text(seed, 30_000) for seed in (2, 3, 4))
    rows = [
        (1, None),
        (2, ""),
        (3, passage),
        (4, f"{a}\n{passage}"),
        (4, f"{passage}\n{b}"),
    ]
    rows += [(None, f"{c}\n{passage}")] * 2
    docs = make_documents(spark, rows).selectExpr("'stale' AS lines_dropped", "*")
    cleaned_df = drop_recurring_lines(docs, RULES)

    assert cleaned_df.columns == docs.columns
    expected = [
        (1, None, 0),
        (2, "", 0),
        (3, passage, 0),
        (4, a, 1),
        (4, b, 1),
        (None, c, 1),
        (None, c, 1),
    ]
    assert collect_sorted_tuples(
        cleaned_df, "doc_id", "text", "lines_dropped", "dropped"
    ) == [(*row, "own dropped") for row in expected]
    assert drop_recurring_lines(docs.limit(0)).isEmpty()
