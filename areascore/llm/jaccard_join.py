"""Jaccard similarity self-join of documents on word shingles (based on Christiani, Pagh and Sivertsen, 2018).

1. Deduplicate documents with identical shingle sets.
2. Start each run with all sets in one bucket. Split a bucket by a few sampled MinHash tokens, once per branch, so that
   a similar pair is expected to collide on at least one of these chosen paths. Split child buckets recursively until
   they are small, or until splitting stops reducing the cost because they consist of near-duplicates. Add runs until
   the target recall is met at the depth reached.
3. Compare the full shingle sets within each final bucket exactly, and merge the links into connected components
   (similarity classes).
"""

from __future__ import annotations

import math
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    inline,
    lit,
    max_by,
    pmod,
    sequence,
    struct,
    substring,
    xxhash64,
    zeroifnull,
)

from areascore.distributed.hot_keys import skew_join
from areascore.distributed.scratch import materialize
from areascore.llm.bucket_comparison import compare_buckets
from areascore.llm.components import merge_groups
from areascore.llm.join_rules import JoinRules
from areascore.llm.shingles import SKETCH_TOKENS, SUMMARY_TYPE, TOKEN_BYTES, summarise
from areascore.llm.tables import (
    select_with_document_key,
    materialize_lookup,
    small_batches,
)
from areascore.llm.text import map_texts

_PLANNED_DEPTH = 4


def find_similarity_classes(
    docs: DataFrame, rules: JoinRules = JoinRules()
) -> DataFrame:
    """Return each document's ``class_id`` (the minimum id in its connected component) and its number of ``links``.

    Two documents are linked if their Jaccard similarity reaches the threshold; every link is verified exactly. Words
    are split on whitespace and compared case-insensitively. A text shorter than one shingle is treated as a single
    shingle, so null and blank texts are duplicates of each other. Rows are deduplicated by ``doc_id`` and counted in
    ``input_rows``; if their texts differ, the one with the largest hash is used. Rows with a null id are skipped. Other
    columns are ignored, and empty input returns an empty result.
    """
    with small_batches(docs.sparkSession):
        doc_sketches = materialize(_compute_sketches(docs, rules))
    shingle_sets = materialize(
        doc_sketches.groupBy("fingerprint", "shingles", "sketch").agg(
            F.min("doc_id").alias("node"), count("*").alias("copies")
        )
    )
    members = materialize(
        _select_buckets(shingle_sets, rules).join(
            shingle_sets.select("node", "shingles", "copies"), "node"
        )
    )
    with small_batches(docs.sparkSession):
        matches = materialize(
            compare_buckets(
                members, materialize(_fetch_member_texts(docs, members)), rules
            )
        )

    components = materialize(merge_groups(matches.select("node", "group")))
    classes = skew_join(
        components,
        materialize(components.groupBy("group").agg(F.min("node").alias("class_id"))),
        "group",
    )
    linked_nodes = classes.join(
        matches.groupBy("node").agg(F.sum("links").alias("links")), "node"
    )
    duplicate_sets = (
        shingle_sets.join(linked_nodes, "node", "left")
        .select(
            "fingerprint",
            coalesce("class_id", "node").alias("class_id"),
            (zeroifnull("links") + col("copies") - 1).alias("links"),
        )
        .filter(col("links") > 0)
    )
    return skew_join(
        doc_sketches.drop("shingles", "sketch"),
        materialize(duplicate_sets),
        "fingerprint",
        how="left",
    ).select(
        "doc_id",
        coalesce("class_id", "doc_id").alias("class_id"),
        zeroifnull("links").alias("links"),
        "input_rows",
    )


def drop_near_duplicates(docs: DataFrame, rules: JoinRules = JoinRules()) -> DataFrame:
    """Keep one row, with all columns, for the minimum ``doc_id`` in each class. Rows with a null id are kept."""
    is_canonical = col("doc_id") == col("class_id")
    classes = find_similarity_classes(docs, rules)
    affected_ids = materialize_lookup(
        classes.filter(~is_canonical | (col("input_rows") > 1)).select(
            "doc_id", is_canonical.alias("stays")
        )
    )
    rows = select_with_document_key(docs, struct("*").alias("row"))
    repeated_rows = rows.join(affected_ids.filter("stays"), "doc_id", "left_semi")
    deduplicated = repeated_rows.groupBy("doc_id").agg(
        max_by("row", "text_key").alias("row")
    )
    return (
        rows.join(affected_ids, "doc_id", "left_anti")
        .select("row.*")
        .union(deduplicated.select("row.*"))
    )


def _compute_sketches(docs: DataFrame, rules: JoinRules) -> DataFrame:
    summary = map_texts(
        col("text"),
        partial(summarise, width=rules.shingle_words),
        SUMMARY_TYPE,
        max_bytes=1 << 19,
    )
    return (
        select_with_document_key(
            docs.filter(col("doc_id").isNotNull()), summary.alias("summary")
        )
        .groupBy(col("doc_id").cast("bigint").alias("doc_id"))
        .agg(
            max_by("summary", "text_key").alias("summary"),
            count("*").alias("input_rows"),
        )
        .select("doc_id", "input_rows", "summary.*")
    )


def _select_buckets(shingle_sets: DataFrame, rules: JoinRules) -> DataFrame:
    """Return the number of final ``buckets`` containing each ``node``, grouped by bucket ``leader``.

    Different runs mostly produce heavily overlapping buckets. A bucket's leader is the smallest node that shares any
    bucket with its own minimum node. Buckets with the same leader are merged so that their sets are compared only once.
    """
    sketches = shingle_sets.select("node", "sketch")
    levels: list[DataFrame] = []
    completed_runs, depth = 0, _PLANNED_DEPTH
    while completed_runs < (required_runs := rules.runs_for(depth)):
        new_levels = _split_buckets(
            sketches, range(completed_runs, required_runs), rules
        )
        levels += new_levels
        completed_runs = required_runs
        depth = max(depth, len(new_levels))
    final_members = (
        reduce(DataFrame.union, levels).filter("is_final").select("node", "least")
    )
    leaders = final_members.groupBy("node").agg(
        F.min("least").alias("leader"), F.max("least").alias("least")
    )
    leader_lookup = materialize(
        leaders.filter(col("node") == col("least")).drop("node")
    )
    return (
        skew_join(final_members, leader_lookup, "least")
        .groupBy("node", "leader")
        .agg(count("*").alias("buckets"))
    )


def _split_buckets(
    sketches: DataFrame, runs: range, rules: JoinRules
) -> list[DataFrame]:
    """Split the buckets of the given runs until all are final. Return each level's members, excluding singletons."""
    root_paths = explode(sequence(lit(runs.start).cast("bigint"), lit(runs.stop - 1)))
    frontier = sketches.select(
        "node", "sketch", root_paths.alias("path"), lit(math.inf).alias("size")
    )
    child_paths = explode(
        array(*(_child_path(branch, rules) for branch in range(rules.branches)))
    )
    levels = []
    while True:
        children = frontier.select(
            "node", col("size").alias("parent_size"), child_paths.alias("path")
        )
        buckets = (
            children.groupBy("path")
            .agg(
                count("*").alias("size"),
                F.min("node").alias("least"),
                F.max("parent_size").alias("parent_size"),
            )
            .filter(col("size") > 1)
            .select("path", "size", "least", _is_final_bucket(rules).alias("is_final"))
        )
        levels.append(
            materialize(
                skew_join(children.select("node", "path"), materialize(buckets), "path")
            )
        )
        pending_members = levels[-1].filter(~col("is_final"))
        if pending_members.isEmpty():
            return levels
        pending_paths = pending_members.groupBy("node").agg(
            collect_list(struct("path", "size")).alias("paths")
        )
        frontier = sketches.join(materialize_lookup(pending_paths), "node").select(
            "node", "sketch", inline("paths")
        )


def _is_final_bucket(rules: JoinRules) -> Column:
    """Return whether brute-force comparison of a bucket is cheaper than further splits, based on the last split."""
    size = col("size")
    size_ratio = col("size") / col("parent_size")
    comparisons_grew = rules.branches * size_ratio**2 >= 1
    rows_grew = rules.branches * size_ratio >= 1
    fits_in_tile = size <= 2 * rules.block_size
    return (size <= rules.bucket_size) | comparisons_grew | (rows_grew & fits_in_tile)


def _child_path(branch: int, rules: JoinRules) -> Column:
    """Hash ``path`` with the set's MinHash tokens at the positions sampled for this bucket and branch."""
    sample_hashes = (
        xxhash64("path", lit(branch), lit(i)) for i in range(rules.tokens_per_split)
    )
    positions = (
        pmod(sample_hash, lit(SKETCH_TOKENS)).cast("int")
        for sample_hash in sample_hashes
    )
    tokens = (
        substring("sketch", position * TOKEN_BYTES + 1, TOKEN_BYTES)
        for position in positions
    )
    return xxhash64("path", lit(branch), *tokens)


def _fetch_member_texts(docs: DataFrame, members: DataFrame) -> DataFrame:
    return (
        docs.select(
            col("doc_id").cast("bigint").alias("node"), col("text").cast("string")
        )
        .join(materialize_lookup(members.select("node").distinct()), "node")
        .groupBy("node")
        .agg(max_by("text", xxhash64("text")).alias("text"))
    )
