"""Tests for language identification."""

from __future__ import annotations

import zlib

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from areascore.llm import queries
from areascore.llm.language import train_language_profiles
from tests.building import collect_as_dict, table
from tests.llm.samples import (
    make_documents,
    collect_sorted_tuples,
    with_conflicting_columns,
)

LABELLED_SCHEMA = "lang string, text string"
TRAINING_SAMPLES = [
    (
        "en",
        "The weather was cold that night, and the children who were waiting with their mother went to the house.",
    ),
    (
        "de",
        "Das Wetter war nachts kalt, und die Kinder, die mit ihrer Mutter gewartet hatten, gingen nach Hause.",
    ),
    (
        "sv",
        "Vädret var kallt den natten, och barnen som hade väntat med sin mamma gick hem för att sova på kvällen.",
    ),
    (
        "ru",
        "Погода в ту ночь была холодной, и дети, которые ждали вместе со своей матерью, пошли домой.",
    ),
    (None, "Sin idioma"),
    ("xx", None),
    ("yy", "12345"),
]


@pytest.fixture(scope="module")
def profiles(spark):
    return train_language_profiles(
        with_conflicting_columns(table(spark, LABELLED_SCHEMA, TRAINING_SAMPLES))
    )


def predict_languages(spark, profiles, texts):
    predictions_df = make_documents(spark, enumerate(texts)).select(
        "doc_id", profiles.identify(col("text")).alias("found")
    )
    return [
        row[1:]
        for row in collect_sorted_tuples(
            predictions_df, "doc_id", "found.lang_pred", "found.accepted", "found.score"
        )
    ]


def test_identifies_unseen_sentences_and_handles_edge_cases(spark, profiles):
    cases = {
        "They were with the others in the night.": ("en", True),
        "DIE MUTTER UND IHRE KINDER WARTEN NICHT": ("de", True),
        "Och sedan gick hon för att vänta på barnen.": ("sv", True),
        "Дети были дома со своей сестрой.": ("ru", True),
        "the house " * 500 + TRAINING_SAMPLES[1][1] * 20_000: ("de", True),
        "": ("und", False),
        "12 + 30 = 42 \u0301 🌲": ("und", False),
        None: ("und", False),
    }
    predictions = predict_languages(spark, profiles, cases)

    assert [row[:2] for row in predictions] == list(cases.values())
    assert all(
        0 < score <= 1 if accepted else score == 0 for _, accepted, score in predictions
    )


def test_score_depends_on_character_order_and_unseen_script_is_rejected(
    spark, profiles
):
    cjk_text = "".join(map(chr, range(0x4E00, 0x4E00 + 9000)))
    original_pred, reversed_pred, cjk_pred = predict_languages(
        spark,
        profiles,
        [TRAINING_SAMPLES[0][1], TRAINING_SAMPLES[0][1][::-1], cjk_text],
    )

    assert original_pred[2] == pytest.approx(1) and reversed_pred[2] < 0.3
    assert cjk_pred[0] in profiles.languages and not cjk_pred[1]


def test_prototypes_ignore_partitioning_and_unusable_training_rows(spark, profiles):
    retrained = train_language_profiles(
        table(spark, LABELLED_SCHEMA, TRAINING_SAMPLES[::-1]).coalesce(1)
    )

    assert profiles.languages == ("de", "en", "ru", "sv")
    assert np.array_equal(retrained.prototypes, profiles.prototypes)


def test_ties_break_alphabetically_and_empty_profiles_predict_undetermined(spark):
    tied_profiles = train_language_profiles(
        table(spark, LABELLED_SCHEMA, [("b", "same words"), ("a", "same words")])
    )
    empty_profiles = train_language_profiles(table(spark, LABELLED_SCHEMA, []))

    assert predict_languages(spark, tied_profiles, ["same"])[0][0] == "a"
    assert predict_languages(spark, empty_profiles, ["text", None]) == [
        ("und", True, 0),
        ("und", False, 0),
    ]
    assert predict_languages(spark, empty_profiles, []) == []


def test_query_is_accurate_on_held_out_documents_without_label_leakage(
    spark, small_dir, tmp_path
):
    docs = queries.read_table(spark, small_dir, "documents")
    true_labels = collect_as_dict(docs, "doc_id", "lang")
    held_out_ids = [
        doc_id for doc_id in true_labels if zlib.crc32(str(doc_id).encode()) % 5 == 0
    ]
    mislabelled_df = docs.withColumn(
        "lang", when(col("doc_id").isin(held_out_ids), "zz").otherwise(col("lang"))
    )
    mislabelled_df.write.parquet(str(tmp_path / "documents.parquet"))
    predictions = collect_as_dict(
        queries.language_id(spark, small_dir),
        "doc_id",
        ("held_out", "lang_pred", "score"),
    )

    assert {doc_id for doc_id, row in predictions.items() if row[0]} == set(
        held_out_ids
    )
    assert sum(
        predictions[doc_id][1] == true_labels[doc_id] for doc_id in held_out_ids
    ) >= 0.95 * len(held_out_ids)
    assert (
        collect_as_dict(
            queries.language_id(spark, str(tmp_path)),
            "doc_id",
            ("held_out", "lang_pred", "score"),
        )
        == predictions
    )
