"""Train the licence classifier: multinomial logistic regression on word n-grams, calibrated on held-out folds."""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Any

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    collect_set,
    desc,
    explode,
    from_json,
    get,
    inline,
    lit,
    lower,
    posexplode_outer,
    regexp_extract_all,
    size,
    sort_array,
    struct,
    xxhash64,
)

from areascore.distributed.scratch import materialize
from areascore.llm.fitting import SparseBinaryMatrix, minimise
from areascore.llm.license_notices import NO_LICENSE, UNKNOWN, labelled_notices
from areascore.llm.tables import bounded_sample, materialize_lookup

WORD_PATTERN = r"[\p{L}\p{N}]+"

# N-grams made only of these words occur in most paragraphs and carry no signal about the licence.
_STOP_WORDS = "a an and are as at be by for from he in is it of on or she that the this to was with".split()

_NUM_FOLDS = 4
_L2_PENALTY = 0.05


@dataclass(frozen=True)
class LicenseModel:
    """A trained classifier: class labels, intercepts, per-n-gram class ``weights`` and per-family ``templates``."""

    classes: tuple[str, ...]
    intercepts: tuple[float, ...]
    weights: DataFrame
    templates: DataFrame


def load_builtin_notices(spark: SparkSession) -> DataFrame:
    """Return the labelled paragraphs bundled with the library."""
    return _literal_table(spark, labelled_notices(), "family string, text string")


def word_ngrams(paragraphs: DataFrame) -> DataFrame:
    """Explode ``text`` into an ``ngram`` column, with one row per hashed lowercase unigram or bigram."""
    other_columns = [name for name in paragraphs.columns if name != "text"]
    tokenized = paragraphs.select(
        *other_columns,
        regexp_extract_all(lower("text"), lit(WORD_PATTERN), 0).alias("words"),
    )
    # Use posexplode_outer so that the optimiser does not infer a filter that would tokenize every text twice.
    exploded = tokenized.select(
        "*", posexplode_outer("words").alias("place", "word")
    ).filter(col("word").isNotNull())
    hashes = array(xxhash64("word"), xxhash64("word", get("words", col("place") + 1)))
    return exploded.select(*other_columns, explode(hashes).alias("ngram"))


def train_license_model(
    notices: DataFrame, max_examples: int = 20_000, max_ngrams: int | None = None
) -> LicenseModel:
    """Train the classifier on at most ``max_examples`` rows of ``family`` and ``text``.

    If ``max_ngrams`` is set, the vocabulary is limited to that many of the most frequent n-grams. The family ``none``
    labels ordinary text and ``unknown`` labels notices of any other licence; both require examples. Rows with a null
    are skipped and duplicates are removed. Examples of the named families also become their templates.
    """
    spark = notices.sparkSession
    sample = bounded_sample(
        notices.select("family", "text").dropna().distinct(), max_examples
    )
    ngrams = word_ngrams(
        sample.withColumn("example", xxhash64("family", "text"))
    ).distinct()
    stop_text = " ".join(
        f"{first} {second}" for first in _STOP_WORDS for second in _STOP_WORDS
    )
    stop_ngrams = word_ngrams(
        _literal_table(spark, [{"text": stop_text}], "text string")
    )
    filtered_ngrams = materialize(ngrams.join(stop_ngrams, "ngram", "left_anti"))
    if max_ngrams is not None:
        top_ngrams = (
            filtered_ngrams.groupBy("ngram")
            .count()
            .orderBy(desc("count"), "ngram")
            .limit(max_ngrams)
        )
        filtered_ngrams = materialize(
            filtered_ngrams.join(top_ngrams, "ngram", "left_semi")
        )

    examples = sorted(
        filtered_ngrams.groupBy("example", "family")
        .agg(sort_array(collect_list("ngram")))
        .collect()
    )
    classes = sorted({family for _, family, _ in examples})
    if not {UNKNOWN, NO_LICENSE} <= set(classes):
        raise ValueError(
            f"The notices need examples of the families {UNKNOWN} and {NO_LICENSE}"
        )
    vocabulary, col_indices = np.unique(
        np.concatenate([hashes for *_, hashes in examples]), return_inverse=True
    )
    row_indices = np.repeat(
        np.arange(len(examples)), [len(hashes) for *_, hashes in examples]
    )
    labels = np.array([classes.index(family) for _, family, _ in examples])
    coefficients = _fit_calibrated(
        SparseBinaryMatrix(row_indices, col_indices, (len(examples), len(vocabulary))),
        labels,
        classes.index(UNKNOWN),
    )

    records = [
        {"ngram": ngram, "weights": row}
        for ngram, row in zip(vocabulary.tolist(), coefficients[:-1].round(6).tolist())
    ]
    weights = _literal_table(spark, records, "ngram long, weights array<double>")
    return LicenseModel(
        tuple(classes),
        tuple(coefficients[-1].tolist()),
        materialize_lookup(weights),
        materialize_lookup(_build_templates(filtered_ngrams)),
    )


def _build_templates(ngrams: DataFrame) -> DataFrame:
    """Collect each family's examples as n-grams with shares summing to 1, down-weighting those in many families."""
    num_families = size(collect_set("family").over(Window.partitionBy("ngram")))
    return (
        ngrams.filter(col("family") != NO_LICENSE)
        .withColumn("weight", 1 / num_families)
        .withColumn(
            "share", col("weight") / F.sum("weight").over(Window.partitionBy("example"))
        )
        .filter(col("family") != UNKNOWN)
        .groupBy("example", "family")
        .agg(sort_array(collect_list(struct("ngram", "share"))).alias("template"))
        .groupBy("family")
        .agg(collect_list("template").alias("templates"))
    )


def _literal_table(
    spark: SparkSession, records: Sequence[Mapping[str, Any]], schema: str
) -> DataFrame:
    rows = from_json(lit(json.dumps(records)), f"array<struct<{schema}>>")
    return spark.range(0, 1, numPartitions=1).select(inline(rows))


def _fit_calibrated(
    features: SparseBinaryMatrix, labels: np.ndarray, unknown_index: int
) -> np.ndarray:
    """Fit on all examples, calibrating the temperature and the unknown class's bias on out-of-fold logits."""
    targets = np.eye(labels.max() + 1)[labels]
    folds = np.arange(len(labels)) % _NUM_FOLDS
    held_out_logits = np.zeros(targets.shape)
    for fold in range(_NUM_FOLDS):
        held_out_logits[folds == fold] = _logits(
            features, _fit_softmax(features, targets * (folds != fold)[:, None])
        )[folds == fold]
    is_unknown = np.arange(targets.shape[1]) == unknown_index

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        loss, residuals = _cross_entropy(
            held_out_logits * (1 + params[0]) + is_unknown * params[1], targets
        )
        return loss + params @ params / 2, params + [
            (residuals * held_out_logits).sum(),
            residuals[:, unknown_index].sum(),
        ]

    scale_delta, unknown_bias = minimise(objective, np.zeros(2))
    coefficients = _fit_softmax(features, targets) * (1 + scale_delta)
    coefficients[-1, unknown_index] += unknown_bias
    return coefficients


def _fit_softmax(features: SparseBinaryMatrix, targets: np.ndarray) -> np.ndarray:
    """Return one row of weights per n-gram, followed by the intercepts. Examples with all-zero targets are ignored."""
    shape = features.shape[1] + 1, targets.shape[1]

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        loss, residuals = _cross_entropy(
            _logits(features, params.reshape(shape)), targets
        )
        gradient = np.vstack(
            [
                np.column_stack(
                    [
                        features.column_sums(class_residuals)
                        for class_residuals in residuals.T
                    ]
                ),
                residuals.sum(axis=0),
            ]
        )
        return (
            loss + _L2_PENALTY / 2 * params @ params,
            gradient.ravel() + _L2_PENALTY * params,
        )

    return minimise(objective, np.zeros(shape).ravel()).reshape(shape)


def _logits(features: SparseBinaryMatrix, coefficients: np.ndarray) -> np.ndarray:
    return (
        np.column_stack([features.row_sums(weights) for weights in coefficients[:-1].T])
        + coefficients[-1]
    )


def _cross_entropy(logits: np.ndarray, targets: np.ndarray) -> tuple[float, np.ndarray]:
    shifted = logits - logits.max(axis=1, keepdims=True)
    log_probs = shifted - np.log(np.exp(shifted).sum(axis=1, keepdims=True))
    return (
        -(targets * log_probs).sum(),
        np.exp(log_probs) * targets.sum(axis=1, keepdims=True) - targets,
    )
