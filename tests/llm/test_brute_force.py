"""Check the model-based operators and sequence packing against naive reference implementations on synthetic data."""

from __future__ import annotations

import math
import random
import re
from collections import Counter
from itertools import pairwise, permutations

import numpy as np
import pytest
import xxhash
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col
from pytest import approx

from areascore.llm.cutting_stock import solve_cutting_stock
from areascore.llm.language import train_language_profiles
from areascore.llm.license_model import load_builtin_notices, train_license_model
from areascore.llm.license_scan import find_license_paragraphs
from areascore.llm.quality import grade_documents, train_quality_model
from areascore.llm.queries import URL_RULES
from areascore.llm.text import mix64
from areascore.llm.trees import SplitNode, fit_tree
from areascore.llm.url_filter import classify_urls, train_url_model
from tests.building import collect_as_dict, table
from tests.llm.samples import make_documents


def predict_tree(tree: SplitNode | float, features: list[float]) -> float:
    while isinstance(tree, SplitNode):
        tree = tree.low if features[tree.feature] <= tree.threshold else tree.high
    return tree


def entropy(text: str) -> float:
    return -sum(
        count / len(text) * math.log2(count / len(text))
        for count in Counter(text).values()
    )


def lexical_features(url: str, host: str, path: str, query: str) -> list[float]:
    segment_counts = [
        sum(map(bool, text.split(sep)))
        for text, sep in ((host, "."), (path, "/"), (query, "&"))
    ]
    digit_ratios = [sum(map(str.isdigit, text)) / len(text) for text in (url, host)]
    return [
        len(url),
        len(host),
        len(query),
        *segment_counts,
        host.count("-"),
        *digit_ratios,
        entropy(url),
        entropy(host),
    ]


def compute_trigram_profile(texts: list[str], dimensions: int) -> np.ndarray:
    """Return the L2-normalized weighted sum of trigram vectors, each the product of its letters' rotated sign vectors."""

    def sign_vector(letter: str) -> np.ndarray:
        seeds = np.array(
            [lane << 21 | ord(letter) for lane in range(1, dimensions // 64 + 1)],
            np.uint64,
        )
        return 1 - 2 * np.unpackbits(mix64(mix64(seeds)).view(np.uint8)).astype(int)

    words = [
        f"\0{word}\0"
        for text in texts
        for word in re.findall(r"[^\W\d_]+", text.lower())
    ]
    profile = np.zeros(dimensions)
    for trigram, count in Counter(
        word[i : i + 3] for word in words for i in range(len(word) - 2)
    ).items():
        trigram_vector = math.prod(
            np.roll(sign_vector(letter), 64 * pos)
            for pos, letter in enumerate(reversed(trigram))
        )
        profile += round(16 * math.sqrt(count)) * trigram_vector
    return profile / np.linalg.norm(profile)


def ngram_hash(*words: str) -> int:
    """Hash words like Spark's ``xxhash64``, seeding each word's hash with the previous one."""
    seed = 42
    for word in words:
        seed = xxhash.xxh64_intdigest(word.encode(), seed)
    return seed - (seed >> 63 << 64)


def min_sequence_count(lengths: list[int], capacity: int) -> int:
    """Return the optimal sequence count by running next-fit packing on every permutation of the lengths."""

    def count_sequences(permutation: tuple[int, ...]) -> int:
        num_sequences, remaining = 0, 0
        for length in permutation:
            if length > remaining:
                num_sequences = num_sequences + 1
                remaining = capacity
            remaining -= length
        return num_sequences

    return min(map(count_sequences, set(permutations(lengths))))


@pytest.mark.parametrize("seed", range(10))
def test_tree_split_minimizes_gini_impurity(seed):
    rng = np.random.default_rng(seed)
    features = rng.integers(8, size=(60, 4)).astype(float)
    labels = rng.integers(2, size=60).astype(float)

    def impurity(is_low: np.ndarray) -> float:
        return sum(
            side.sum() * (1 - side.mean()) for side in (labels[is_low], labels[~is_low])
        )

    min_impurity = min(
        impurity(column <= value)
        for column in features.T
        for value in np.unique(column)[:-1]
    )
    stump = fit_tree(features, labels, depth=1, min_leaf=1)
    assert impurity(features[:, stump.feature] <= stump.threshold) == approx(
        min_impurity
    )


def test_url_verdicts_match_naive_rule_and_tree_evaluation(spark):
    rng = random.Random(0)

    def random_url_parts(host: str) -> tuple[str, str, str, str]:
        path = "/" + "/".join(
            rng.choices(["en", "de", "fr", "4711", "gardens"], k=rng.randint(0, 4))
        )
        query = "&".join(f"p={rng.randrange(999)}" for _ in range(rng.randint(0, 5)))
        return f"https://{host}{path}?{query}", host, path, query

    # Training on a single host makes the suffix statistics constant, so no tree splits on them.
    train_urls = [random_url_parts("site.test") for _ in range(300)]
    train_rows = [
        (url, query.count("&") + path.count("4711") > 2)
        for url, _, path, query in train_urls
    ]
    model = train_url_model(
        table(spark, "url string, blocked boolean", train_rows), rounds=10
    )
    hosts = [
        "example.net",
        "m.example.net",
        "myexample.net",
        "a-1.example.com",
        "b.org",
        "borg",
        "c.test",
    ]
    pages = [random_url_parts(host) for host in hosts * 30]

    expected = {}
    for page_id, (url, host, path, query) in enumerate(pages):
        margin = sum(
            predict_tree(tree, lexical_features(url, host, path, query))
            for tree in model.trees
        )
        domains = {host.split(".", depth)[-1] for depth in range(host.count(".") + 1)}
        matching_rules = {
            r.host + r.path: r.verdict
            for r in URL_RULES
            if r.host in domains and path.startswith(r.path)
        }
        rule = max(matching_rules, key=len, default=None)
        verdict = matching_rules.get(rule, "block" if margin > 0 else "allow")
        expected[page_id] = rule, verdict, approx(1 / (1 + math.exp(-margin)))
    urls_df = table(
        spark, "page_id bigint, url string", enumerate(url for url, *_ in pages)
    )
    classified_df = classify_urls(urls_df, model, URL_RULES)

    assert (
        collect_as_dict(
            classified_df, "page_id", ("rule", "verdict", "block_probability")
        )
        == expected
    )
    assert len({row[:2] for row in expected.values()}) == len(URL_RULES) + 2


def test_grades_of_identical_texts_match_label_distribution(spark):
    grades = [1] * 10 + [2] * 35 + [4] * 40 + [7] * 15
    docs_df = make_documents(
        spark, [(doc_id, "the same few words") for doc_id in range(len(grades))]
    )
    model = train_quality_model(
        docs_df, table(spark, "doc_id bigint, grade int", enumerate(grades))
    )

    for min_grade in (1, 2, 3, 7, 8):
        row = grade_documents(docs_df, model, min_grade=min_grade).first()
        assert row["expected_grade"] == approx(np.mean(grades), abs=0.01)
        assert row["tail_probability"] == approx(
            np.mean([grade >= min_grade for grade in grades]), abs=0.002
        )


def test_license_predictions_match_naive_softmax_and_template_similarity(spark):
    model = train_license_model(load_builtin_notices(spark))
    weights = dict(model.weights.collect())
    templates = dict(model.templates.collect())
    names = [
        "the MIT License",
        "the Apache License",
        "CC BY-NC 4.0",
        "the GNU General Public License",
        "a blue moon",
    ]
    texts = [
        f"{prefix} under {name}."
        for prefix in ("Licensed", "This is distributed", "We slept")
        for name in names
    ]

    expected = {}
    for doc_id, text in enumerate(texts):
        words = re.findall(r"\w+", text.lower())
        known_ngrams = {
            *map(ngram_hash, words),
            *(ngram_hash(*pair) for pair in pairwise(words)),
        } & weights.keys()
        exp_logits = np.exp(
            np.sum(
                [model.intercepts, *(weights[ngram] for ngram in known_ngrams)], axis=0
            )
        )
        probabilities = dict(zip(model.classes, exp_logits / exp_logits.sum()))
        if known_ngrams and probabilities["none"] < 0.5:
            top_class = max(probabilities, key=probabilities.get)
            similarities = [
                sum(weight for ngram, weight in template if ngram in known_ngrams)
                for template in templates.get(top_class, [])
            ]
            scores = (
                approx(score, abs=1e-6)
                for score in (probabilities[top_class], max(similarities, default=0))
            )
            expected[doc_id] = "unknown" if top_class == "none" else top_class, *scores
    predictions_df = find_license_paragraphs(
        make_documents(spark, enumerate(texts)), model
    )

    assert (
        collect_as_dict(
            predictions_df, "doc_id", ("predicted", "probability", "similarity")
        )
        == expected
    )
    assert 8 <= len(expected) < len(texts)


def test_language_scores_match_cosine_similarity_of_naive_trigram_profiles(spark):
    train_texts = {
        "en": [
            "The children were waiting with their mother.",
            *["It was a cold night."] * 2,
        ],
        "sv": ["Barnen väntade med sin mamma.", "Det var en kall kväll på ön."],
    }
    train_rows = [
        (language, text) for language, texts in train_texts.items() for text in texts
    ]
    model = train_language_profiles(
        table(spark, "lang string, text string", train_rows).repartition(3),
        dimensions=256,
    )
    texts = [
        "THEIR mother's 2 children",
        "Mamma var på ön, på ön!",
        "the night " * 300 + "kväll",
    ]

    expected = {}
    for doc_id, text in enumerate(texts):
        similarities = {
            language: compute_trigram_profile([text], 256)
            @ compute_trigram_profile(samples, 256)
            for language, samples in train_texts.items()
        }
        expected[doc_id] = max(similarities, key=similarities.get), approx(
            max(similarities.values()), abs=1e-8
        )
    predictions_df = make_documents(spark, enumerate(texts)).select(
        "doc_id", model.identify(col("text")).alias("found")
    )

    assert (
        collect_as_dict(
            predictions_df.select("doc_id", "found.*"), "doc_id", ("lang_pred", "score")
        )
        == expected
    )


@settings(deadline=None, max_examples=200, derandomize=True)
@given(st.lists(st.integers(1, 20), min_size=1, max_size=7))
def test_packing_plan_is_valid_and_within_one_sequence_of_optimal(lengths):
    plan = solve_cutting_stock(Counter(lengths), capacity=20)
    sequences = [
        list(Counter(pattern.pieces).elements())
        for pattern in plan
        for _ in range(pattern.sequences)
    ]

    assert sorted(length for pieces in sequences for length in pieces) == sorted(
        lengths
    )
    assert max(map(sum, sequences)) <= 20
    assert len(sequences) <= min_sequence_count(lengths, 20) + 1
