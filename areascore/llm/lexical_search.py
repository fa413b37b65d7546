"""BM25 document ranking over a term-partitioned pipeline (based on Moffat, Webber and Zobel, 2007).

Each term is assigned to one stage. Queries (items) pass through the stages in bundles, along with sparse accumulators
that hold the partial score of every document matched so far. Each stage adds the contributions of its terms, and the
last stage selects the top k. Scores are integers, so the result does not depend on the order of addition.

Terms are processed from rarest to most frequent, which keeps the accumulators small while they still need shuffling.
Each stage is also sharded by document, which avoids skew by spreading very frequent terms across all tasks.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    col,
    collect_list,
    count,
    desc,
    explode,
    expr,
    floor,
    greatest,
    inline,
    lit,
    ln,
    log,
    monotonically_increasing_id,
    pmod,
    row_number,
    sequence,
    xxhash64,
    zeroifnull,
)

from areascore.distributed.hot_keys import skew_join
from areascore.distributed.scratch import materialize
from areascore.distributed.tasks import default_num_partitions
from areascore.llm.postings import term_counts
from areascore.llm.tables import deduplicate_by_id, small_batches
from areascore.llm.text import counts_to_offsets

_TILE_KEY = ("bundle", "shard")
_ACCUMULATOR_SCHEMA = "bundle long, shard long, item_id long, terms array<long>, doc_ids array<long>, scores array<long>"
# Terms in each stage are up to this many times as frequent as those in the previous stage.
_FREQUENCY_STEP = 32.0
_POSTINGS_PER_SHARD = 500_000


@dataclass(frozen=True)
class SearchRules:
    """Integer-scaled BM25 parameters, plus pipeline tuning options that do not affect the result.

    ``saturation`` is 10 * k1 and ``length_weight`` is 100 * b. A task holds the accumulators of about
    ``bundle_items`` items for about ``shard_documents`` documents at a time.
    """

    saturation: int = 8
    length_weight: int = 90
    stages: int = 3
    bundle_items: int = 512
    shard_documents: int = 1024

    def __post_init__(self) -> None:
        if self.saturation < 0 or not 0 <= self.length_weight <= 100 or self.stages < 1:
            raise ValueError(
                "saturation must be at least 0, length_weight from 0 to 100 and stages at least 1"
            )


def search_documents(
    docs: DataFrame, items: DataFrame, k: int = 10, rules: SearchRules = SearchRules()
) -> DataFrame:
    """Return up to ``k`` top documents with a positive score for each item, as item_id, rank, doc_id and score.

    Both inputs have an id and a ``text`` of any length. Each term counts once per item, and ties go to the smaller
    ``doc_id``. Texts that are null, empty or have no terms never match and are excluded from the corpus statistics.
    Rows are deduplicated by id, keeping the maximum text, and rows with a null id are skipped. Other columns are
    ignored. If either input is empty, the result is empty.
    """
    query_terms = term_counts(
        deduplicate_by_id(items.select("item_id", "text"), "item_id"), "item_id"
    )
    query_terms = materialize(query_terms.select("item_id", "term").dropna())
    with small_batches(docs.sparkSession):
        unique_docs = deduplicate_by_id(docs.select("doc_id", "text"), "doc_id")
        postings = materialize(
            term_counts(unique_docs, "doc_id", query_terms.select("term").distinct())
        )
    num_docs, total_length = (
        postings.filter(col("term").isNull()).agg(count("*"), F.sum("length")).first()
    )
    term_stats = materialize(
        _compute_term_stats(postings, query_terms, num_docs, rules)
    )

    num_bundles = max(
        math.ceil(
            query_terms.select("item_id").distinct().count() / rules.bundle_items
        ),
        1,
    )
    (num_postings,) = term_stats.agg(zeroifnull(F.sum("df"))).first()
    num_shards = math.ceil(
        max(num_docs / rules.shard_documents, num_postings / _POSTINGS_PER_SHARD, 1)
    )
    bundle_id = pmod(xxhash64("item_id"), lit(num_bundles))
    term_routes = materialize(
        skew_join(query_terms, term_stats, "term").withColumn("bundle", bundle_id)
    )

    accumulators = _init_accumulators(term_routes, num_shards)
    for stage in range(rules.stages):
        stage_terms = (
            term_routes.filter(col("stage") == stage)
            .select("term", "term_id", "weight", "bundle")
            .distinct()
        )
        contributions = skew_join(
            postings.dropna(subset="term"), materialize(stage_terms), "term"
        ).select(
            "bundle",
            pmod(xxhash64("doc_id"), lit(num_shards)).alias("shard"),
            "term_id",
            "doc_id",
            _bm25_term_score(num_docs, total_length or 1, rules).alias("score"),
        )
        accumulators = _run_stage(
            accumulators, contributions, k if stage == rules.stages - 1 else None
        )

    candidates = accumulators.select(
        "item_id", inline(arrays_zip("doc_ids", "scores")).alias("doc_id", "score")
    )
    rank = row_number().over(
        Window.partitionBy("item_id").orderBy(desc("score"), "doc_id")
    )
    return candidates.select("item_id", rank.alias("rank"), "doc_id", "score").filter(
        col("rank") <= k
    )


def _compute_term_stats(
    postings: DataFrame, query_terms: DataFrame, num_docs: int, rules: SearchRules
) -> DataFrame:
    """Return ``term_id``, ``df``, IDF ``weight`` and assigned ``stage`` for each query term with a positive weight."""
    doc_frequencies = (
        postings.groupBy("term")
        .agg(count("*").alias("df"))
        .join(query_terms, "term", "left_semi")
    )
    rarity = floor(log(_FREQUENCY_STEP, num_docs / col("df")))
    return doc_frequencies.withColumns(
        {
            "term_id": monotonically_increasing_id(),
            "weight": floor(1000 * ln((2 * num_docs + 2) / (2 * col("df") + 1))),
            "stage": greatest(rules.stages - 1 - rarity, lit(0)),
        }
    ).filter(col("weight") > 0)


def _bm25_term_score(num_docs: int, total_length: int, rules: SearchRules) -> Column:
    relative_length = (
        f"({rules.length_weight} * length * {num_docs}L) div {total_length}L"
    )
    length_norm = (
        f"{rules.saturation} * ({100 - rules.length_weight} + {relative_length})"
    )
    return expr(f"weight * ((1000000000 * tf) div (1000 * tf + {length_norm}))")


def _init_accumulators(term_routes: DataFrame, num_shards: int) -> DataFrame:
    items = term_routes.groupBy("bundle", "item_id").agg(
        collect_list("term_id").alias("terms")
    )
    shard = explode(sequence(lit(0).cast("bigint"), lit(num_shards - 1))).alias("shard")
    empty_array = array().cast("array<bigint>")
    # Repartition first: Spark sizes tasks by their input and does not account for the fan-out of the explode.
    repartitioned = items.repartition(
        default_num_partitions(term_routes.sparkSession), "item_id"
    )
    return repartitioned.select(
        "bundle",
        shard,
        "item_id",
        "terms",
        empty_array.alias("doc_ids"),
        empty_array.alias("scores"),
    )


def _run_stage(
    accumulators: DataFrame, contributions: DataFrame, top_k: int | None
) -> DataFrame:
    num_partitions = default_num_partitions(accumulators.sparkSession)
    grouped_accumulators, grouped_postings = (
        df.repartition(num_partitions, *_TILE_KEY).groupBy(*_TILE_KEY)
        for df in (accumulators, contributions)
    )
    return grouped_accumulators.cogroup(grouped_postings).applyInArrow(
        lambda bundle, postings: _accumulate_postings(bundle, postings, top_k),
        _ACCUMULATOR_SCHEMA,
    )


def _accumulate_postings(
    bundle: pa.Table, postings: pa.Table, top_k: int | None
) -> pa.Table:
    """Add the postings of one stage and shard to a bundle's accumulators, keeping the ``top_k`` per item if set."""
    postings = postings.sort_by("term_id")
    term_ids, posting_doc_ids, posting_scores = (
        postings[name].to_numpy() for name in ("term_id", "doc_id", "score")
    )
    seen_doc_ids = bundle["doc_ids"].combine_chunks().flatten().to_numpy()
    doc_ids = np.sort(
        pa.array(np.concatenate([posting_doc_ids, seen_doc_ids])).unique().to_numpy()
    )
    doc_indices = np.searchsorted(doc_ids, posting_doc_ids)

    result_doc_ids, result_scores = [], []
    for item in zip(bundle["terms"], bundle["doc_ids"], bundle["scores"]):
        terms, prev_doc_ids, prev_scores = (field.values.to_numpy() for field in item)
        totals = np.zeros(len(doc_ids), np.int64)
        totals[np.searchsorted(doc_ids, prev_doc_ids)] = prev_scores
        starts, stops = (
            np.searchsorted(term_ids, terms, side) for side in ("left", "right")
        )
        for start, stop in zip(starts[starts < stops], stops[starts < stops]):
            totals[doc_indices[start:stop]] += posting_scores[start:stop]
        selected = (
            np.flatnonzero(totals) if top_k is None else _top_k_indices(totals, top_k)
        )
        result_doc_ids.append(doc_ids[selected])
        result_scores.append(totals[selected])

    offsets = counts_to_offsets(np.array([len(ids) for ids in result_doc_ids]))
    doc_lists, score_lists = (
        pa.ListArray.from_arrays(offsets, np.concatenate(arrays))
        for arrays in (result_doc_ids, result_scores)
    )
    list_columns = {
        "terms": bundle["terms"].cast(doc_lists.type),
        "doc_ids": doc_lists,
        "scores": score_lists,
    }
    return pa.table(
        {name: bundle[name] for name in (*_TILE_KEY, "item_id")} | list_columns
    )


def _top_k_indices(scores: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of the ``k`` highest positive scores, breaking ties by lowest index."""
    threshold = np.partition(scores, -k)[-k] if len(scores) > k else 0
    candidates = np.flatnonzero(scores >= max(threshold, 1))
    return candidates[np.argsort(-scores[candidates], kind="stable")[:k]]
