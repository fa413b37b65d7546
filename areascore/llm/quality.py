"""Grade documents using ordinal regression with a cumulative logit link (McCullagh, 1980).

All grades share one weight vector over hashed features, which maps each text to a latent score. Ordered thresholds
divide the scores into grades: the probability of at least a given grade is the sigmoid of score minus threshold.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, exp, lit

from areascore.distributed.scratch import materialize
from areascore.llm.fitting import SparseBinaryMatrix, minimise
from areascore.llm.tables import bounded_sample, materialize_lookup
from areascore.llm.text import (
    DIGIT,
    SPACE,
    SYMBOL,
    UPPER,
    CharacterBatch,
    map_texts,
    mix64,
    counts_to_offsets,
    counts_to_parent_indices,
)

_HASH_BITS = 20
# Individual inflected forms are too rare to learn from, but usually share a prefix.
_STEM_LENGTH = 5
_RATIO_THRESHOLDS = np.array([0.05, 0.1, 0.15, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9])
_LENGTH_THRESHOLDS = 2 ** np.arange(1, 12)
# Pseudo-count that shrinks a feature's effect as if it had also appeared in this many average texts.
_PRIOR_COUNT = 5
_L2_PENALTY = 0.3


@dataclass(frozen=True)
class QualityModel:
    """Fitted model: ascending grades, a threshold for each but the lowest, and hashed features with their weights."""

    grades: tuple[float, ...]
    thresholds: tuple[float, ...]
    features: np.ndarray
    weights: np.ndarray


def train_quality_model(
    docs: DataFrame,
    ratings: DataFrame,
    max_examples: int = 10_000,
    max_features: int | None = None,
) -> QualityModel:
    """Train on the full text of at most ``max_examples`` rated documents; ``ratings`` has ``doc_id`` and ``grade``.

    A document with multiple ratings uses the lowest. Ratings with nulls or no matching document are skipped, and null
    texts are treated as empty. The model keeps all observed features, or the ``max_features`` most predictive ones if
    set. With only one distinct grade it always predicts that grade, and with no training data it predicts grade 0.
    """
    labels = (
        ratings.groupBy("doc_id")
        .agg(F.min("grade").cast("double").alias("grade"))
        .dropna()
    )
    sampled_labels = bounded_sample(
        materialize(labels.join(docs.select("doc_id"), "doc_id", "left_semi")),
        max_examples,
    )
    training_data = (
        docs.select("doc_id", "text")
        .join(materialize_lookup(sampled_labels), "doc_id")
        .groupBy("doc_id", "grade")
        .agg(F.max("text").alias("text"))
        .select(
            "doc_id",
            "grade",
            map_texts(col("text"), _feature_lists, "array<int>").alias("features"),
        )
        .toArrow()
        .sort_by("doc_id")
    )
    grades, ranks = np.unique(training_data["grade"].to_numpy(), return_inverse=True)
    if len(grades) < 2:
        return QualityModel(
            tuple(grades.tolist()) or (0.0,), (), np.zeros(0, int), np.zeros(0)
        )
    feature_lists = training_data["features"].combine_chunks()
    rows = counts_to_parent_indices(feature_lists.value_lengths().to_numpy())
    columns = feature_lists.flatten().to_numpy()
    feature_matrix = SparseBinaryMatrix(rows, columns, (len(ranks), 1 << _HASH_BITS))
    features, scales, feature_matrix = _select_features(
        feature_matrix, ranks, max_features
    )
    weights, thresholds = _fit_ordinal_regression(feature_matrix, scales, ranks)
    return QualityModel(
        tuple(grades.tolist()), tuple(thresholds.tolist()), features, weights
    )


def grade_documents(
    docs: DataFrame, model: QualityModel, min_grade: float, min_probability: float = 0.5
) -> DataFrame:
    """Return each row's ``doc_id``, ``expected_grade``, ``tail_probability`` and ``keep`` flag.

    ``tail_probability`` is the probability that the grade is at least ``min_grade``; ``keep`` is true if it is at least
    ``min_probability``. Null and blank texts are graded as empty and never kept. Duplicate rows and null ids are
    preserved, other columns are ignored, and empty input returns no rows.
    """
    scored = docs.select(
        "doc_id",
        coalesce(col("text").rlike(r"\S"), lit(False)).alias("has_text"),
        map_texts(
            col("text"), partial(_compute_latent_scores, model=model), "double"
        ).alias("place"),
    )
    tail_probs = [
        lit(1.0),
        *(1 / (1 + exp(threshold - col("place"))) for threshold in model.thresholds),
    ]
    grade_steps = np.diff(model.grades, prepend=0).tolist()
    min_grade_prob = next(
        (prob for grade, prob in zip(model.grades, tail_probs) if grade >= min_grade),
        lit(0.0),
    )
    return scored.select(
        "doc_id",
        sum(step * prob for step, prob in zip(grade_steps, tail_probs)).alias(
            "expected_grade"
        ),
        min_grade_prob.alias("tail_probability"),
        (col("has_text") & (min_grade_prob >= min_probability)).alias("keep"),
    )


def _extract_hashed_features(texts: pa.Array) -> SparseBinaryMatrix:
    """Build binary features for words, stems, symbol runs, and thresholded length, character and repetition stats."""
    characters = CharacterBatch.of(texts)
    words = characters.words(characters.kinds >= DIGIT)
    symbols = characters.words(characters.kinds == SYMBOL)
    word_keys, word_counts = np.unique(
        _pack_feature_keys(words.owners, words.hashes), return_counts=True
    )
    doc_indices = word_keys >> _HASH_BITS
    lengths = np.bincount(words.owners, minlength=len(texts))
    non_space_counts = characters.count(characters.kinds != SPACE).clip(min=1)
    ratios = [
        *(
            characters.count(characters.kinds == kind) / non_space_counts
            for kind in (SYMBOL, DIGIT, UPPER)
        ),
        np.bincount(doc_indices, word_counts - 1, len(texts)) / lengths.clip(min=1),
        np.bincount(doc_indices, word_counts * (word_counts - 1), len(texts))
        / lengths.clip(min=1) ** 2,
    ]
    indicators = np.hstack(
        [
            lengths[:, None] >= _LENGTH_THRESHOLDS,
            *(ratio[:, None] >= _RATIO_THRESHOLDS for ratio in ratios),
        ]
    )
    indicator_rows, indicator_columns = np.nonzero(indicators)
    stems = characters.words(characters.kinds >= DIGIT, _STEM_LENGTH)
    stem_and_symbol_keys = [
        _pack_feature_keys(tokens.owners, tokens.hashes) for tokens in (stems, symbols)
    ]
    keys = np.sort(
        np.concatenate(
            [
                word_keys,
                *stem_and_symbol_keys,
                _pack_feature_keys(
                    indicator_rows, mix64(indicator_columns.astype(np.uint64))
                ),
            ]
        )
    )
    keys = keys[np.diff(keys, prepend=-1) > 0]
    return SparseBinaryMatrix(
        keys >> _HASH_BITS,
        keys & ((1 << _HASH_BITS) - 1),
        (len(texts), 1 << _HASH_BITS),
    )


def _pack_feature_keys(doc_indices: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    return doc_indices << _HASH_BITS | (hashes >> (64 - _HASH_BITS)).view(np.int64)


def _feature_lists(texts: pa.Array) -> pa.Array:
    feature_matrix = _extract_hashed_features(texts)
    offsets = counts_to_offsets(np.bincount(feature_matrix.rows, minlength=len(texts)))
    return pa.ListArray.from_arrays(offsets, feature_matrix.columns.astype(np.int32))


def _compute_latent_scores(texts: pa.Array, model: QualityModel) -> pa.Array:
    weights = np.zeros(1 << _HASH_BITS, np.float32)
    weights[model.features] = model.weights
    return pa.array(_extract_hashed_features(texts).row_sums(weights), pa.float64())


def _select_features(
    feature_matrix: SparseBinaryMatrix, ranks: np.ndarray, max_features: int | None
) -> tuple[np.ndarray, np.ndarray, SparseBinaryMatrix]:
    """Return the features most significantly associated with the grade, their effect sizes and the reduced matrix."""
    counts = feature_matrix.column_sums(np.ones(len(ranks)))
    deviations = np.abs(
        feature_matrix.column_sums((ranks - ranks.mean()) / ranks.std())
    )
    variances = counts * (1 - counts / len(ranks)) + _PRIOR_COUNT
    observed = np.flatnonzero(counts)
    features = observed[
        np.argsort(-(deviations / np.sqrt(variances))[observed], kind="stable")[
            :max_features
        ]
    ]
    feature_to_column = np.full(feature_matrix.shape[1], -1, np.int32)
    feature_to_column[features] = np.arange(len(features))
    columns = feature_to_column[feature_matrix.columns]
    reduced_matrix = SparseBinaryMatrix(
        feature_matrix.rows[columns >= 0],
        columns[columns >= 0],
        (len(ranks), len(features)),
    )
    return features, (deviations / variances)[features], reduced_matrix


def _fit_ordinal_regression(
    feature_matrix: SparseBinaryMatrix, scales: np.ndarray, ranks: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Maximise the penalised likelihood. Weights are in units of ``scales``, so strong features are penalised less."""
    num_features = len(scales)
    num_thresholds = int(ranks.max())

    def unpack_params(params: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        # Parameterise thresholds as positive increments so that they stay ordered.
        return params[:num_features] * scales, np.cumsum(
            [params[num_features], *np.exp(params[num_features + 1 :].clip(max=30))]
        )

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        weights, thresholds = unpack_params(params)
        edges = np.array([-np.inf, *thresholds, np.inf])
        scores = feature_matrix.row_sums(weights)
        p_at_least, p_above = (
            (1 + np.tanh((scores - edges[ranks + offset]) / 2)) / 2 for offset in (0, 1)
        )
        likelihoods = (p_at_least - p_above).clip(min=1e-15)
        lower_term = p_at_least * (1 - p_at_least) / likelihoods
        upper_term = p_above * (1 - p_above) / likelihoods
        threshold_grad = (
            np.bincount(ranks, lower_term)[1:] - np.bincount(ranks, upper_term)[:-1]
        )
        increment_grad = np.cumsum(threshold_grad[::-1])[::-1] * [
            1,
            *np.diff(thresholds),
        ]
        weight_grad = (
            feature_matrix.column_sums(upper_term - lower_term) * scales
            + _L2_PENALTY * params[:num_features]
        )
        penalty = _L2_PENALTY / 2 * params[:num_features] @ params[:num_features]
        return penalty - np.log(likelihoods).sum(), np.concatenate(
            [weight_grad, increment_grad]
        )

    return unpack_params(minimise(objective, np.zeros(num_features + num_thresholds)))
