"""Tests for the Jaccard similarity join, checked against a brute-force all-pairs comparison."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import length, zeroifnull

from areascore.distributed import summaries
from areascore.llm import bucket_comparison, queries
from areascore.llm.components import merge_groups
from areascore.llm.jaccard_join import drop_near_duplicates, find_similarity_classes
from areascore.llm.join_rules import JoinRules
from tests.building import collect_as_dict, table
from tests.llm.samples import make_documents, make_unique_text, collect_sorted_tuples


def brute_force_clusters(texts: dict[int, str]) -> dict[int, tuple[int, int]]:
    words = {doc_id: text.lower().split() for doc_id, text in texts.items()}
    shingles = {
        doc_id: {tuple(tokens[i : i + 5]) for i in range(max(len(tokens) - 4, 1))}
        for doc_id, tokens in words.items()
    }
    neighbors = {
        a: [
            b
            for b in shingles
            if 5 * len(shingles[a] & shingles[b]) >= 4 * len(shingles[a] | shingles[b])
        ]
        for a in shingles
    }
    labels = {doc_id: doc_id for doc_id in shingles}
    while (
        new_labels := {a: min(labels[b] for b in neighbors[a]) for a in shingles}
    ) != labels:
        labels = new_labels
    return {doc_id: (labels[doc_id], len(neighbors[doc_id]) - 1) for doc_id in shingles}


def apply_random_edits(text: str, num_edits: int, rng: random.Random) -> str:
    words = text.split()
    for i in rng.sample(range(len(words)), num_edits):
        words[i] = f"edit{rng.random()}"
    return " ".join(words)


def test_clusters_and_links_match_brute_force_with_chains_and_tiled_bucket(spark):
    rng = random.Random(1)
    chain_words = make_unique_text(1, 400).split()
    texts = [
        apply_random_edits(make_unique_text(2, 150), rng.randint(0, 3), rng)
        for _ in range(100)
    ]
    texts += [" ".join(chain_words[start : start + 104]) for start in range(0, 290, 7)]
    texts += [
        f"{make_unique_text(3, 60)} {make_unique_text(seed, 25)}"
        for seed in range(100, 180)
    ]
    texts += [
        apply_random_edits(make_unique_text(seed, 120), num_edits, rng)
        for seed in range(200, 220)
        for num_edits in (0, 0, 1, 4)
    ]
    rng.shuffle(texts)
    corpus = {i - 50: text for i, text in enumerate(texts)}
    rules = JoinRules(recall=0.9999, bucket_size=6, block_size=25)

    clusters_df = find_similarity_classes(make_documents(spark, corpus.items()), rules)
    assert collect_as_dict(
        clusters_df, "doc_id", ("class_id", "links")
    ) == brute_force_clusters(corpus)


@pytest.mark.parametrize("broadcast_bytes", [0, summaries.MAX_BYTES])
def test_dense_cluster_links_are_counted_without_pairwise_comparison(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(summaries, "MAX_BYTES", broadcast_bytes)
    rng = random.Random(2)
    tile_dfs = []
    original_tiles_fn = bucket_comparison._tiles
    monkeypatch.setattr(
        bucket_comparison,
        "_tiles",
        lambda *args: tile_dfs.append(original_tiles_fn(*args)) or tile_dfs[0],
    )
    corpus = {
        doc_id: f"{make_unique_text(1, 150)} visit{doc_id}" for doc_id in range(3, 400)
    }
    corpus |= {
        doc_id: apply_random_edits(make_unique_text(1, 150), 3 + doc_id % 2, rng)
        for doc_id in range(3)
    }

    clusters_df = find_similarity_classes(
        make_documents(spark, corpus.items()), JoinRules(bucket_size=10, block_size=20)
    )
    assert collect_as_dict(
        clusters_df, "doc_id", ("class_id", "links")
    ) == brute_force_clusters(corpus)
    # Comparing all block pairs would replicate each document into 20 tiles.
    assert tile_dfs[0].count() < 2 * len(corpus)


@pytest.fixture
def bytes_sent_to_tiles(spark, monkeypatch):
    """Return a function that joins copies with one edited word each, checks them against brute force and returns tile input bytes."""
    tile_dfs = []
    original_tiles_fn = bucket_comparison._tiles
    monkeypatch.setattr(
        bucket_comparison,
        "_tiles",
        lambda *args: tile_dfs.append(original_tiles_fn(*args)) or tile_dfs[-1],
    )

    def measure_tile_bytes(num_copies: int, num_words: int) -> int:
        rng = random.Random(3)
        corpus = {
            doc_id: apply_random_edits(make_unique_text(1, num_words), 1, rng)
            for doc_id in range(num_copies)
        }
        # One split is enough to bucket the near-duplicates together, and only the tiles are being measured.
        rules = JoinRules(recall=0.9999, bucket_size=num_copies, block_size=25)
        clusters_df = find_similarity_classes(
            make_documents(spark, corpus.items()), rules
        )
        assert collect_as_dict(
            clusters_df, "doc_id", ("class_id", "links")
        ) == brute_force_clusters(corpus)
        return tile_dfs[-1].agg(zeroifnull(F.sum(length("difference")))).first()[0]

    return measure_tile_bytes


def test_skips_tiling_when_all_documents_are_close_to_an_absent_original(
    bytes_sent_to_tiles,
):
    assert bytes_sent_to_tiles(num_copies=200, num_words=120) == 0


def test_tile_bytes_scale_roughly_linearly_with_sparse_cluster_size(
    bytes_sent_to_tiles,
):
    assert (
        0
        < bytes_sent_to_tiles(num_copies=600, num_words=90)
        <= 5 * bytes_sent_to_tiles(num_copies=150, num_words=90)
    )


def test_meets_target_recall_at_threshold_with_no_false_positives(spark):
    rows = []
    for seed in range(600):
        words = make_unique_text(seed, 54).split()
        # The first 44 words cover 40 of the 50 shingles; the first 43 cover only 39.
        rows += [
            (2 * seed, " ".join(words)),
            (2 * seed + 1, " ".join(words[: 44 if seed < 500 else 43])),
        ]
    link_counts = collect_as_dict(
        find_similarity_classes(make_documents(spark, rows)), "doc_id", "links"
    )

    assert sum(link_counts[2 * seed] for seed in range(500)) >= 495
    assert not any(link_counts[doc_id] for doc_id in range(1000, 1200))


def test_deduplicates_edge_case_rows_to_one_per_cluster(spark):
    long_text = make_unique_text(1, 150_000)
    rows = [
        (1, None),
        (2, " "),
        (3, "Two words"),
        (4, "two\nWORDS"),
        (5, "two"),
        (6, long_text),
        (7, f"new {long_text}"),
    ]
    rows += [(8, f"{long_text[: len(long_text) // 2]} {make_unique_text(2, 75_000)}")]
    rows += [
        *[(9, make_unique_text(3))] * 3,
        (10, make_unique_text(3)),
        (None, make_unique_text(3)),
    ]
    docs_df = make_documents(spark, rows)
    deduplicated_df = drop_near_duplicates(docs_df)

    assert deduplicated_df.columns == docs_df.columns
    assert collect_sorted_tuples(deduplicated_df, "doc_id", "links") == [
        (doc_id, "own links") for doc_id in (1, 3, 5, 6, 8, 9, None)
    ]


def test_empty_table(spark):
    assert find_similarity_classes(make_documents(spark, [])).isEmpty()


def test_run_count_increases_with_split_depth_and_target_recall():
    assert (
        JoinRules().runs_for(1)
        < JoinRules().runs_for(8)
        < JoinRules(recall=0.9999).runs_for(8)
    )
    with pytest.raises(ValueError, match="recall"):
        JoinRules(recall=1)


def test_merges_long_chains_spanning_multiple_tasks(spark):
    memberships = [
        (node + offset, node) for node in range(120) if node != 59 for offset in (0, 1)
    ]
    groups = collect_as_dict(
        merge_groups(table(spark, "node bigint, group bigint", memberships), 45),
        "node",
        "group",
    )

    assert [groups[node] for node in range(121)] == [groups[0]] * 60 + [
        groups[120]
    ] * 61
    assert groups[0] != groups[120]


def test_query_matches_brute_force(spark, small_dir):
    texts = collect_as_dict(
        queries.read_table(spark, small_dir, "documents"), "doc_id", "text"
    )

    assert collect_as_dict(
        queries.jaccard_join(spark, small_dir), "doc_id", ("class_id", "links")
    ) == brute_force_clusters(texts)
