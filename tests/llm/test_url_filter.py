"""Tests for URL filtering. All URLs are synthetic."""

from __future__ import annotations

import random

import pytest

from areascore.llm.example_urls import generate_example_urls
from areascore.llm.queries import URL_RULES, url_filter
from areascore.llm.url_filter import (
    UrlRule,
    classify_urls,
    generate_seed_labels,
    train_url_model,
)
from tests.building import collect_as_dict, table
from tests.llm.samples import (
    VOCABULARY,
    collect_sorted_tuples,
    with_conflicting_columns,
)

PAGES_SCHEMA = "page_id bigint, url string"
LABELLED_SCHEMA = "url string, blocked boolean"


def make_labelled_urls(seed: int, count: int) -> list[tuple[str, bool]]:
    """Generate (url, blocked) pairs. Each blocked URL has one signal: a random hex host, many query parameters or a .test TLD."""
    rng = random.Random(seed)
    rows = []
    for block_reason in rng.choices(
        ["none", "host", "parameters", "suffix"], [6, 1, 1, 1], k=count
    ):
        host = (
            f"{rng.getrandbits(64):x}"
            if block_reason == "host"
            else rng.choice(VOCABULARY)
        )
        tld = "test" if block_reason == "suffix" else "info"
        num_params = (
            rng.randint(5, 9) if block_reason == "parameters" else rng.randint(0, 2)
        )
        query = "&".join(f"p={i}" for i in range(num_params))
        path = "/".join(rng.choices(VOCABULARY, k=rng.randint(0, 4)))
        rows.append((f"https://{host}.{tld}/{path}?{query}", block_reason != "none"))
    return rows


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        *make_labelled_urls(1, 900),
        (None, True),
        ("https://a.info/", None),
        *make_labelled_urls(1, 50),
    ]
    return train_url_model(table(spark, LABELLED_SCHEMA, rows), max_examples=400)


def test_model_classifies_urls_from_unseen_hosts(spark, model):
    held_out = make_labelled_urls(2, 300)
    pages_df = table(
        spark,
        PAGES_SCHEMA,
        [(page_id, url) for page_id, (url, _) in enumerate(held_out)],
    )
    verdicts = collect_as_dict(classify_urls(pages_df, model), "page_id", "verdict")

    assert (
        sum(
            (verdicts[page_id] == "block") == blocked
            for page_id, (_, blocked) in enumerate(held_out)
        )
        >= 295
    )


def test_applies_longest_matching_rule_and_parses_edge_case_urls(spark, model):
    cases = [
        (
            "https://WWW.Example.NET/en/1?x=/de/#y",
            "www.example.net",
            "/en/1",
            "example.net/en/",
        ),
        ("http://example.net/EN/", "example.net", "/EN/", "net/"),
        ("http://myexample.net/en/", "myexample.net", "/en/", "net/"),
        ("http://example.net?/en/", "example.net", "", None),
        ("http://internet/a", "internet", "/a", None),
        ("http://example.net:80/en/", "example.net:80", "/en/", None),
        ("ftp://ÅB.org/fr/a\nb", "Åb.org", "/fr/a\nb", "org/fr/"),
        (
            "x://a.example.com/de/http://b.net/",
            "a.example.com",
            "/de/http://b.net/",
            "example.com/de/",
        ),
        ("https://" + "a." * 50_000 + "net/", "a." * 50_000 + "net", "/", "net/"),
        ("example.net/en/", "", "", None),
        ("", "", "", None),
        (None, "", "", None),
    ]
    rows = [
        *((page_id, *case) for page_id, case in enumerate(cases)),
        (None, *cases[0]),
        (None, *cases[0]),
    ]
    classified_df = classify_urls(
        with_conflicting_columns(table(spark, PAGES_SCHEMA, [row[:2] for row in rows])),
        model,
        URL_RULES,
    )
    actual = collect_sorted_tuples(
        classified_df, "page_id", "host", "path", "rule", "verdict", "block_probability"
    )

    assert [row[:4] for row in actual] == [(row[0], *row[2:]) for row in rows]
    verdict_by_rule = {rule.host + rule.path: rule.verdict for rule in URL_RULES}
    for *_, rule, verdict, probability in actual:
        assert verdict == verdict_by_rule.get(
            rule, "block" if probability > 0.5 else "allow"
        )


def test_first_rule_takes_precedence_on_equal_length(spark, model):
    rules = [UrlRule("block", "a.test", "/"), UrlRule("allow", "test", "/en")]
    pages_df = table(spark, PAGES_SCHEMA, [(1, "http://a.test/en")])

    assert [
        classify_urls(pages_df, model, ordered_rules).first()["verdict"]
        for ordered_rules in (rules, rules[::-1])
    ] == ["block", "allow"]


def test_query_classifies_unseen_sites_without_overfitting_to_hyphens(spark, tmp_path):
    sites = {
        "city-library": False,
        "old-town-choir": False,
        "route66": False,
        "casino": True,
        "lucky-poker": True,
    }
    url_templates = (
        "https://www.{}.example.com/en/12?page=2",
        "http://{}.org/",
        "http://m.{}.example.org/es/4711.html",
    )
    curated_urls = [
        (template.format(site), blocked)
        for site, blocked in sites.items()
        for template in url_templates
    ]
    labelled_urls = [
        *curated_urls,
        *generate_example_urls(spark, sites=500, seed=1).collect(),
    ]
    table(
        spark, PAGES_SCHEMA, enumerate(url for url, _ in labelled_urls)
    ).write.parquet(f"{tmp_path}/pages.parquet")
    probabilities = collect_as_dict(
        url_filter(spark, str(tmp_path)), "page_id", "block_probability"
    )
    is_correct = [
        (probabilities[page_id] > 0.5) == blocked
        for page_id, (_, blocked) in enumerate(labelled_urls)
    ]

    assert all(is_correct[: len(curated_urls)]) and sum(is_correct) > 0.98 * len(
        is_correct
    )


def test_seed_keywords_match_only_whole_words_in_host(spark):
    urls = ["http://Big-CASINO7.test/", "http://roads.test/casino", None]
    labelled_df = generate_seed_labels(table(spark, PAGES_SCHEMA, enumerate(urls)))

    assert collect_as_dict(labelled_df, "url", "blocked") == {
        urls[0]: True,
        urls[1]: False,
    }


def test_untrained_model_allows_all_urls(spark):
    untrained_model = train_url_model(table(spark, LABELLED_SCHEMA, []))
    classified_df = classify_urls(
        table(spark, PAGES_SCHEMA, [(1, "http://a.test/")]), untrained_model
    )

    assert collect_sorted_tuples(classified_df, "verdict", "block_probability") == [
        ("allow", 0.5)
    ]
    assert classify_urls(table(spark, PAGES_SCHEMA, []), untrained_model).isEmpty()
