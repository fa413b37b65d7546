"""Detection of benchmark items in a corpus, including variants with substituted numbers, names or units.

Documents and items are reduced to templates, whose n-gram windows are joined by hash. Windows that match at the same
offset form an alignment. An alignment counts only if its slots are consistent: each slot keeps its type, and names in
the item map one-to-one to names in the document. This distinguishes a re-parameterised question from merely similar
wording. Numbers and units may vary freely, since two of them are often equal by chance.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_join,
    arrays_zip,
    bit_or,
    col,
    collect_set,
    count,
    explode,
    expr,
    flatten,
    least,
    lit,
    lower,
    regexp_extract_all,
    sequence,
    shiftrightunsigned,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from areascore.distributed.hot_keys import skew_join
from areascore.distributed.scratch import materialize
from areascore.llm.item_families import ITEM_COLUMNS, WINDOW_KEY, find_families
from areascore.llm.question_templates import (
    FREE_SLOT,
    NO_SLOT,
    WINDOW_SCHEMA,
    text_windows,
)
from areascore.llm.tables import (
    DOCUMENT_KEY,
    select_with_document_key,
    small_batches,
    join_findings,
)

# Cap the broadcast Bloom filter at 2 ** _MAX_FILTER_BITS cells of 8 bytes, regardless of benchmark size.
_MAX_FILTER_BITS = 22
_FILTER_CELLS_PER_WINDOW = 16


@dataclass(frozen=True)
class MatchRules:
    """Thresholds for matching a document to a benchmark item.

    Consistent windows of ``window`` words must cover ``min_words`` words of an item, or all of a shorter one. Items of
    fewer than ``min_item_words`` words are common phrases and match only a whole line. ``min_consistency`` is the
    minimum ratio of distinct names, on either side, to distinct replacements; 1 requires a strict one-to-one mapping.
    A template alignment must contain at least half a window of literal words, or it would match any list of numbers.
    A window shared by more than ``max_holders`` items is matched once for all of them, with the same results.
    """

    window: int = 8
    min_words: int = 13
    min_item_words: int = 5
    min_consistency: float = 0.9
    max_holders: int = 32


def find_benchmark_matches(
    docs: DataFrame, benchmark: DataFrame, rules: MatchRules = MatchRules()
) -> DataFrame:
    """Return one row for each document and each benchmark item (``item_id``, ``text``) that it contains.

    ``coverage`` is the fraction of the item's words that matched, and ``reparameterised`` indicates that some matched
    only as a template. Case, punctuation and whitespace are ignored. When many items match only through a shared
    passage, they are collapsed into one row that identifies the best-covered item and counts them in ``items``.
    """
    item_windows = materialize(_build_item_windows(benchmark, rules))
    num_windows, widths = item_windows.agg(count("*"), collect_set("width")).first()
    texts = select_with_document_key(docs, col("text").cast("string"))
    vocabulary = materialize(
        _extract_windows(benchmark, [1])
        .filter(~col("verbatim"))
        .select("key")
        .distinct()
    )
    window_filter = partial(
        _might_contain, _build_bloom_filter(item_windows, num_windows)
    )
    vocabulary_filter = partial(
        _might_contain, _build_bloom_filter(vocabulary, vocabulary.count())
    )
    doc_windows = texts.mapInArrow(
        partial(
            text_windows,
            widths=sorted(widths),
            is_wanted=window_filter,
            is_known=vocabulary_filter,
        ),
        f"{texts.drop('text').schema.toDDL()}, {WINDOW_SCHEMA}",
    )
    if families := find_families(item_windows, rules.max_holders):
        with small_batches(docs.sparkSession):
            item_hits, family_hits = families.hits(materialize(doc_windows))
        family_matches = families.remaining(
            _filter_by_coverage(family_hits, ["family"], rules), item_hits
        )
        matches = _match_items(item_hits, rules).unionByName(
            _add_match_metrics(family_matches)
        )
    else:
        matches = _match_items(skew_join(doc_windows, item_windows, *WINDOW_KEY), rules)
    phrases = materialize(_find_short_items(benchmark, item_windows))
    if not phrases.isEmpty():
        matches = matches.unionByName(
            _match_whole_lines(docs, phrases).withColumn("items", lit(1))
        )
    with small_batches(docs.sparkSession):
        return materialize(matches)


def flag_contamination(
    docs: DataFrame, benchmark: DataFrame, rules: MatchRules = MatchRules()
) -> DataFrame:
    """Return each row's ``doc_id``, ``contaminated`` flag, number of ``matched_items`` and best match.

    The best match has the highest coverage, with ties broken by lowest ``item_id``. Duplicate rows and rows with a null
    id are evaluated like any other, each on its own full text. Null and empty texts are never flagged, and an empty
    benchmark flags nothing. Items with no words match nothing, and duplicate items count once. Other columns of either
    table are ignored, and an empty corpus yields an empty result.
    """
    best_match = F.min(
        struct(
            (-col("coverage")).alias("order"), "item_id", "coverage", "reparameterised"
        )
    )
    matches = find_benchmark_matches(docs, benchmark, rules)
    findings = matches.groupBy(*DOCUMENT_KEY).agg(
        F.sum("items").alias("matched_items"), best_match.alias("best")
    )
    return join_findings(docs.select("doc_id", "text"), findings).select(
        "doc_id",
        col("best").isNotNull().alias("contaminated"),
        zeroifnull("matched_items").alias("matched_items"),
        "best.item_id",
        zeroifnull("best.coverage").alias("coverage"),
        "best.reparameterised",
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rules: MatchRules = MatchRules()
) -> DataFrame:
    """Drop the rows that ``flag_contamination`` would flag, preserving all columns."""
    contaminated = find_benchmark_matches(docs, benchmark, rules).select(*DOCUMENT_KEY)
    return join_findings(docs, contaminated, "left_anti").select("row.*")


def _match_items(hits: DataFrame, rules: MatchRules) -> DataFrame:
    return _add_match_metrics(
        _filter_by_coverage(hits, ITEM_COLUMNS, rules).withColumn(
            "items", lit(1).cast("bigint")
        )
    )


def _filter_by_coverage(
    hits: DataFrame, target_cols: Sequence[str], rules: MatchRules
) -> DataFrame:
    """Return the document-item or document-family pairs whose consistent alignments cover at least ``needed`` words."""
    group_cols = [*DOCUMENT_KEY, *target_cols, "needed", "width"]
    replacements = F.filter(
        arrays_zip("item_slots", "slots"),
        lambda pair: ~pair["slots"].isin(NO_SLOT, FREE_SLOT),
    )
    literal_positions = transform(
        "item_slots", lambda slot, i: when(slot == NO_SLOT, col("item_place") + i)
    )
    alignments = (
        hits.groupBy(
            *group_cols, "verbatim", (col("place") - col("item_place")).alias("shift")
        )
        .agg(
            collect_set("item_place").alias("places"),
            array_distinct(flatten(collect_set(replacements))).alias("replacements"),
            size(
                array_distinct(flatten(collect_set(array_compact(literal_positions))))
            ).alias("literals"),
        )
        .filter(col("verbatim") | (2 * col("literals") >= col("width")))
    )
    num_distinct = least(
        *(
            size(array_distinct(f"replacements.{side}"))
            for side in ("item_slots", "slots")
        )
    )
    return (
        alignments.filter(num_distinct >= rules.min_consistency * size("replacements"))
        .select(*group_cols, "verbatim", explode("places").alias("place"))
        .groupBy(*group_cols)
        .agg(
            _count_covered_words(collect_set("place")).alias("words"),
            _count_covered_words(
                collect_set(when(col("verbatim"), col("place")))
            ).alias("verbatim_words"),
        )
        .filter(col("words") >= col("needed"))
    )


def _add_match_metrics(matches: DataFrame) -> DataFrame:
    return matches.select(
        *DOCUMENT_KEY,
        "item_id",
        (col("words") / col("item_words")).alias("coverage"),
        (col("verbatim_words") < col("words")).alias("reparameterised"),
        "items",
    )


def _distinct_items(benchmark: DataFrame) -> DataFrame:
    return benchmark.select(
        "item_id", xxhash64("text").alias("item_key"), col("text").cast("string")
    ).distinct()


def _extract_windows(benchmark: DataFrame, widths: Sequence[int]) -> DataFrame:
    items = _distinct_items(benchmark)
    return items.mapInArrow(
        partial(
            text_windows, widths=widths, is_wanted=partial(np.ones_like, dtype=bool)
        ),
        f"{items.drop('text').schema.toDDL()}, {WINDOW_SCHEMA}",
    )


def _build_item_windows(benchmark: DataFrame, rules: MatchRules) -> DataFrame:
    """Return all windows of the benchmark items. An item shorter than a window forms one window of its own length."""
    return (
        _extract_windows(
            benchmark, range(min(rules.min_item_words, rules.window), rules.window + 1)
        )
        .filter(
            (col("width") == least("words", lit(rules.window)))
            & (col("words") >= rules.min_item_words)
        )
        .withColumnsRenamed(
            {name: f"item_{name}" for name in ("place", "words", "slots")}
        )
        .withColumn("item", xxhash64("item_id", "item_key"))
        .withColumn("needed", least("item_words", lit(rules.min_words)))
    )


def _normalize_phrase(text: Column) -> Column:
    return array_join(
        regexp_extract_all(lower(text), lit(r"[\p{L}\p{M}\p{N}]+"), 0), " "
    ).alias("phrase")


def _find_short_items(benchmark: DataFrame, item_windows: DataFrame) -> DataFrame:
    short_items = _distinct_items(benchmark).join(item_windows, "item_key", "left_anti")
    return short_items.select("item_id", _normalize_phrase(col("text"))).filter(
        col("phrase") != ""
    )


def _match_whole_lines(docs: DataFrame, phrases: DataFrame) -> DataFrame:
    lines = select_with_document_key(docs, "text").select(
        *DOCUMENT_KEY, explode(split("text", "\n")).alias("line")
    )
    matches = skew_join(
        lines.select(*DOCUMENT_KEY, _normalize_phrase(col("line"))), phrases, "phrase"
    )
    return (
        matches.drop("phrase")
        .distinct()
        .withColumns({"coverage": lit(1.0), "reparameterised": lit(False)})
    )


def _build_bloom_filter(keys_df: DataFrame, num_keys: int) -> Broadcast:
    """Broadcast a Bloom filter of benchmark keys so that tasks can drop nearly all non-matching windows before the join."""
    index_bits = min(
        (_FILTER_CELLS_PER_WINDOW * num_keys + 1).bit_length(), _MAX_FILTER_BITS
    )
    cell_idx = shiftrightunsigned("key", 64 - index_bits).alias("cell")
    cell_masks = (
        keys_df.groupBy(cell_idx)
        .agg(bit_or(expr("shiftleft(1L, int(key & 63))")).alias("mask"))
        .toArrow()
    )
    cells = np.zeros(1 << index_bits, np.int64)
    cells[cell_masks["cell"].to_numpy()] = cell_masks["mask"].to_numpy()
    return keys_df.sparkSession.sparkContext.broadcast(cells.view(np.uint64))


def _might_contain(bit_filter: Broadcast, keys: np.ndarray) -> np.ndarray:
    cells = bit_filter.value
    index_bits = len(cells).bit_length() - 1
    return (
        cells.take((keys >> (64 - index_bits)).view(np.int64)) >> (keys & 63) & 1
    ).astype(bool)


def _count_covered_words(window_starts: Column) -> Column:
    spans = transform(
        window_starts, lambda start: sequence(start, start + col("width") - 1)
    )
    return size(array_distinct(flatten(spans)))
