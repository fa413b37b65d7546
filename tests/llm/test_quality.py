"""Tests for ordinal quality grading. All texts, including the garbled ones, are synthetic."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pytest import approx

from areascore.llm import queries
from areascore.llm.quality import grade_documents, train_quality_model
from tests.building import collect_as_dict, table
from tests.llm.samples import (
    VOCABULARY,
    make_documents,
    make_unique_text,
    collect_sorted_tuples,
)

RATINGS_SCHEMA = "doc_id bigint, grade int"
GRADES = (1, 2, 3, 5)


def make_text(doc_id: int) -> str:
    base_text = make_unique_text(doc_id, 20 + doc_id % 70)
    return [
        base_text.upper().replace(" ", "!! "),
        f"{base_text} clickbait",
        base_text,
        f"therefore {base_text}",
    ][doc_id % 4]


@pytest.fixture(scope="module")
def model(spark):
    docs = make_documents(
        spark,
        [
            *((i, make_text(i)) for i in range(400)),
            (0, make_text(0)),
            (None, "x"),
            (400, None),
        ],
    )
    ratings = [
        *((i, GRADES[i % 4]) for i in range(401)),
        (1, 5),
        (2, None),
        (None, 9),
        (999, 9),
    ]
    return train_quality_model(
        docs, table(spark, RATINGS_SCHEMA, ratings), max_examples=300
    )


def test_predicts_grades_of_held_out_texts(spark, model):
    docs = make_documents(spark, [(i, make_text(i)) for i in range(1000, 1200)])
    predictions = collect_as_dict(
        grade_documents(docs, model, min_grade=3), "doc_id", ("expected_grade", "keep")
    )

    assert model.grades == GRADES and (np.diff(model.thresholds) > 0).all()
    assert predictions == {
        i: (approx(GRADES[i % 4], abs=0.3), i % 4 >= 2) for i in range(1000, 1200)
    }


def test_grades_edge_case_rows_and_includes_end_of_long_texts(spark, model):
    long_text = (
        " ".join(f"{word}x{word}" for word in make_unique_text(1, 60).split())
        + " " * 2_000_000
    )
    rows = [
        (1, None),
        (2, " \n"),
        (3, long_text),
        (4, f"{long_text}clickbait"),
        (None, make_text(3)),
        (None, make_text(3)),
    ]
    predictions = collect_sorted_tuples(
        grade_documents(make_documents(spark, rows), model, min_grade=3),
        "doc_id",
        "keep",
        "tail_probability",
    )

    assert [row[:2] for row in predictions] == [
        (1, False),
        (2, False),
        (3, True),
        (4, False),
        (None, True),
        (None, True),
    ]
    assert all(0 <= row[2] <= 1 for row in predictions)
    assert grade_documents(make_documents(spark, []), model, min_grade=3).isEmpty()


def test_generalizes_to_unseen_words_with_predictive_stem(spark):
    rows = [
        (i, f"{make_unique_text(i, 30)} {'spamm' if i % 2 else ''}{VOCABULARY[i * 37]}")
        for i in range(240)
    ]
    ratings_df = table(spark, RATINGS_SCHEMA, [(i, 1 - i % 2) for i in range(200)])
    model = train_quality_model(make_documents(spark, rows), ratings_df)
    graded_df = grade_documents(make_documents(spark, rows[200:]), model, min_grade=1)

    assert collect_sorted_tuples(graded_df, "doc_id", "keep") == [
        (i, i % 2 == 0) for i in range(200, 240)
    ]


def test_vocabulary_is_limited_only_by_max_features(spark):
    words = VOCABULARY[::100]
    docs = make_documents(spark, [(i, words[i % 100]) for i in range(400)])
    ratings_df = table(spark, RATINGS_SCHEMA, [(i, i % 2) for i in range(400)])
    graded_df = grade_documents(
        make_documents(spark, enumerate(words)),
        train_quality_model(docs, ratings_df),
        min_grade=1,
    )

    assert collect_sorted_tuples(graded_df, "doc_id", "keep") == [
        (i, i % 2 == 1) for i in range(100)
    ]
    assert len(train_quality_model(docs, ratings_df, max_features=150).features) == 150


def test_uninformative_texts_yield_prior_grade_distribution(spark):
    docs = make_documents(spark, [(i, "the same") for i in range(10)])
    model = train_quality_model(
        docs, table(spark, RATINGS_SCHEMA, enumerate([0] * 2 + [1] * 3 + [2] * 5))
    )

    assert model.thresholds == approx((math.log(2 / 8), 0), abs=0.01)
    prediction = grade_documents(docs, model, min_grade=1).first()
    assert (prediction["expected_grade"], prediction["tail_probability"]) == approx(
        (1.3, 0.8), abs=0.01
    )


@pytest.mark.parametrize(
    "ratings, expected", [([], (0, 0, False)), ([(1, 4)], (4, 1, True))]
)
def test_prediction_is_constant_with_fewer_than_two_grades(spark, ratings, expected):
    docs = make_documents(spark, [(1, "text")])
    model = train_quality_model(docs, table(spark, RATINGS_SCHEMA, ratings))

    assert grade_documents(docs, model, min_grade=1).first()[1:] == expected


def test_query_keeps_unlabelled_texts_similar_to_high_quality_non_toxic_examples(
    spark, tmp_path
):
    make_documents(spark, [(i, make_text(i)) for i in range(300)]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    labels = [(i, int(i % 4 != 0), int(i % 4 == 1)) for i in range(200)]
    table(spark, "doc_id bigint, quality int, toxic int", labels).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    graded_df = queries.quality_classifier(spark, str(tmp_path))

    assert collect_sorted_tuples(graded_df, "doc_id", "keep") == [
        (i, i % 4 >= 2) for i in range(300)
    ]
