"""URL filtering with gradient-boosted trees on lexical features, plus manual rules that override the model."""

from __future__ import annotations

import string
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Literal, NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    arrays_overlap,
    coalesce,
    col,
    concat,
    count,
    exp,
    explode,
    expr,
    greatest,
    length,
    lit,
    log2,
    pmod,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    replace,
    split,
    struct,
    translate,
    when,
    xxhash64,
    zeroifnull,
)

from areascore.distributed.hot_keys import skew_join
from areascore.distributed.scratch import materialize
from areascore.llm.tables import bounded_sample
from areascore.llm.trees import SplitNode, fit_boosted_trees, to_sql

# Hostname keywords that indicate gambling, adult content, drug spam, advertising and piracy.
SEED_WORDS = (
    *("bet", "bets", "betting", "casino", "jackpot", "poker", "slots"),
    *("adult", "escort", "porn", "xxx"),
    *("pills", "spam", "viagra"),
    *("ads", "adserver", "tracker"),
    *("keygen", "warez"),
)

_NUM_FOLDS = 5
_SMOOTHING_WEIGHT = 20
_SUFFIX_PATTERNS = {
    "top_level": ("host", r"(?<![^.])[^.]*+\z"),
    "domain": ("host", r"(?<![^.])[^.]*+\.[^.]*+\z"),
    "extension": ("path", r"\.[A-Za-z0-9]{1,5}\z"),
}


class UrlRule(NamedTuple):
    """An allow or block rule for URLs on a host or its subdomains whose path starts with ``path``."""

    verdict: Literal["allow", "block"]
    host: str
    path: str


@dataclass(frozen=True)
class UrlModel:
    """Boosted trees, materialized target encodings for each suffix type and for host words, and the base block rate."""

    trees: Sequence[SplitNode | float]
    suffixes: Mapping[str, DataFrame]
    host_words: DataFrame
    base_rate: float


def generate_seed_labels(
    pages: DataFrame, words: Sequence[str] = SEED_WORDS
) -> DataFrame:
    """Bootstrap labels by marking each non-null ``url`` as ``blocked`` if its host contains one of the words."""
    host_words = split("host", "[^a-z]+")
    urls = _with_host_and_path(pages.select("url").dropna())
    return urls.select(
        "url", arrays_overlap(host_words, lit(list(words))).alias("blocked")
    )


def train_url_model(
    labels_df: DataFrame,
    max_examples: int = 20_000,
    rounds: int = 40,
    depth: int = 3,
    learning_rate: float = 0.3,
) -> UrlModel:
    """Train a model on ``url`` and ``blocked``, after dropping rows with nulls and deduplicating.

    Target encodings for suffixes and host words use all rows. The trees are fitted on at most ``max_examples`` rows,
    half from each class, reweighted to the true class proportions. They are trained on out-of-fold encodings that
    exclude the example's own host, matching inference on an unseen site. With no examples, every URL scores 0.5.
    """
    examples = _with_host_and_path(
        materialize(
            labels_df.select("url", col("blocked").cast("int")).dropna().distinct()
        )
    )
    class_counts = dict(examples.groupBy("blocked").count().collect())
    base_rate = class_counts.get(1, 0) / max(sum(class_counts.values()), 1)
    fold = pmod(xxhash64("host"), lit(_NUM_FOLDS)).cast("int")
    # Use one table per suffix type so the small TLD and extension tables can be broadcast even if domains cannot.
    folds_df = examples.withColumn("fold", fold)
    suffix_encodings = {
        kind: materialize(
            _compute_target_encoding(folds_df, _suffix_key(kind), base_rate)
        )
        for kind in _SUFFIX_PATTERNS
    }
    word_encodings = materialize(
        _compute_target_encoding(
            _explode_host_words(folds_df), xxhash64("word"), base_rate
        )
    )

    class_samples = [
        bounded_sample(examples.where(col("blocked") == label), max_examples // 2)
        for label in (0, 1)
    ]
    features_df, feature_cols = _with_features(
        materialize(class_samples[0].union(class_samples[1])),
        suffix_encodings,
        word_encodings,
        base_rate,
        fold,
    )
    sample = (
        features_df.select("blocked", *feature_cols)
        .toPandas()
        .sort_values(["blocked", *feature_cols])
        .to_numpy(float)
    )
    labels = sample[:, 0]
    sample_counts = np.bincount(labels.astype(int), minlength=2).clip(min=1)
    weights = np.where(
        labels,
        class_counts.get(1, 0) / sample_counts[1],
        class_counts.get(0, 0) / sample_counts[0],
    )
    return UrlModel(
        fit_boosted_trees(sample[:, 1:], labels, weights, rounds, depth, learning_rate),
        suffix_encodings,
        word_encodings,
        base_rate,
    )


def classify_urls(
    pages: DataFrame,
    model: UrlModel,
    rules: Sequence[UrlRule] = (),
    threshold: float = 0.5,
) -> DataFrame:
    """Return each row's ``page_id``, ``host``, ``path``, matching ``rule``, ``verdict`` and ``block_probability``.

    The longest matching rule takes precedence, with ties going to the first. If no rule matches, a URL is blocked when
    its probability exceeds the threshold. The host runs from the first ``://`` to the next ``/``, ``?`` or ``#``, with
    ASCII letters lowercased, and the path from there to ``?`` or ``#``. A URL that is null or lacks ``://`` has an
    empty host and path, and is classified by the model. Duplicate rows and null ids are preserved, other columns are
    ignored, and empty input returns no rows.
    """
    urls = _with_host_and_path(
        pages.select("page_id", coalesce("url", lit("")).alias("url"))
    )
    features_df, feature_cols = _with_features(
        urls, model.suffixes, model.host_words, model.base_rate, lit(_NUM_FOLDS)
    )
    # Summing all trees in one expression would generate a method too large for the JVM to optimize.
    tree_scores = array(*(expr(to_sql(tree, feature_cols)) for tree in model.trees))
    margin = aggregate(tree_scores, lit(0.0), lambda acc, x: acc + x)
    model_verdict = when(col("block_probability") > threshold, "block").otherwise(
        "allow"
    )
    scored_df = features_df.withColumns(
        {"block_probability": 1 / (1 + exp(-margin)), "ruling": _match_rule(rules)}
    )
    verdict = coalesce("ruling.verdict", model_verdict).alias("verdict")
    return scored_df.select(
        "page_id", "host", "path", "ruling.rule", verdict, "block_probability"
    )


def _with_host_and_path(df: DataFrame) -> DataFrame:
    host, path = (
        regexp_extract("url", r"://([^/?#]*)([^?#]*)", group) for group in (1, 2)
    )
    return df.withColumns(
        {
            "host": translate(host, string.ascii_uppercase, string.ascii_lowercase),
            "path": path,
        }
    )


def _match_rule(rules: Sequence[UrlRule]) -> Column:
    matched_rule = when(
        lit(False), lit(None).cast("struct<rule: string, verdict: string>")
    )
    for rule in sorted(rules, key=lambda rule: -len(rule.host + rule.path)):
        is_match = concat(lit("."), "host").endswith(f".{rule.host}") & col(
            "path"
        ).startswith(rule.path)
        rule_struct = struct(
            lit(rule.host + rule.path).alias("rule"), lit(rule.verdict).alias("verdict")
        )
        matched_rule = matched_rule.when(is_match, rule_struct)
    return matched_rule


def _suffix_key(kind: str) -> Column:
    col_name, pattern = _SUFFIX_PATTERNS[kind]
    return xxhash64(regexp_extract(col_name, pattern, 0))


def _explode_host_words(df: DataFrame) -> DataFrame:
    return df.withColumn(
        "word", explode(array_distinct(regexp_extract_all("host", lit("[a-z]+"), 0)))
    )


def _compute_target_encoding(
    examples: DataFrame, key: Column, base_rate: float
) -> DataFrame:
    """Return each key's smoothed block rates: one out-of-fold rate per fold, followed by the rate over all folds."""

    def out_of_fold_rate(fold: int) -> Column:
        blocked = when(col("fold") != fold, col("blocked"))
        return (zeroifnull(F.sum(blocked)) + _SMOOTHING_WEIGHT * base_rate) / (
            count(blocked) + _SMOOTHING_WEIGHT
        )

    return examples.groupBy(key.alias("key")).agg(
        array(*map(out_of_fold_rate, range(_NUM_FOLDS + 1))).alias("rates")
    )


def _with_features(
    urls: DataFrame,
    suffix_encodings: Mapping[str, DataFrame],
    word_encodings: DataFrame,
    base_rate: float,
    fold: Column,
) -> tuple[DataFrame, list[str]]:
    url = col("url")
    host = col("host")
    path = col("path")
    query = regexp_extract(url, r"^[^?#]*+\?([^#]*)", 1)
    lexical_features = {
        "url_length": length(url),
        "host_length": length(host),
        "query_length": length(query),
        "host_depth": _count_matches(host, "[^.]+"),
        "path_depth": _count_matches(path, "[^/]+"),
        "parameters": _count_matches(query, "[^&;]+"),
        "host_hyphens": _count_matches(host, "-"),
        "digit_ratio": _count_matches(url, "[0-9]") / greatest(length(url), lit(1)),
        "host_digit_ratio": _count_matches(host, "[0-9]")
        / greatest(length(host), lit(1)),
        "entropy": _entropy(url),
        "host_entropy": _entropy(host),
    }
    rate = coalesce(col("rates")[fold], lit(base_rate))
    words = _explode_host_words(urls.select("host").distinct()).withColumn(
        "key", xxhash64("word")
    )
    max_word_rates = (
        skew_join(words, word_encodings, "key", how="left")
        .groupBy("host")
        .agg(F.max(rate).alias("worst_word"))
    )
    urls = skew_join(urls, materialize(max_word_rates), "host", how="left").fillna(
        {"worst_word": base_rate}
    )
    for kind in _SUFFIX_PATTERNS:
        urls = skew_join(
            urls.withColumn("key", _suffix_key(kind)),
            suffix_encodings[kind],
            "key",
            how="left",
        )
        urls = urls.withColumn(kind, rate).drop("key", "rates")
    return urls.withColumns(lexical_features), [
        *lexical_features,
        *_SUFFIX_PATTERNS,
        "worst_word",
    ]


def _count_matches(text: Column, pattern: str) -> Column:
    return regexp_count(text, lit(pattern))


def _entropy(text: Column) -> Column:
    def add_entropy_term(acc: Column, char: Column) -> Column:
        frequency = 1 - length(replace(text, char)) / length(text)
        return acc - frequency * log2(frequency)

    return aggregate(
        array_distinct(regexp_extract_all(text, lit("(?s)."), 0)),
        lit(0.0),
        add_entropy_term,
    )
