"""Detect licence notices with a trained paragraph classifier and template matching. Uses only built-in functions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_contains,
    array_distinct,
    array_max,
    array_position,
    bool_and,
    btrim,
    coalesce,
    col,
    collect_list,
    collect_set,
    element_at,
    exp,
    explode,
    expr,
    get,
    lag,
    lead,
    left,
    lit,
    lower,
    max_by,
    nullif,
    posexplode_outer,
    regexp_extract,
    reverse,
    right,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from areascore.llm.license_model import WORD_PATTERN, LicenseModel, word_ngrams
from areascore.llm.license_notices import NO_LICENSE, UNKNOWN
from areascore.llm.tables import DOCUMENT_KEY, select_with_document_key, join_findings

_CANDIDATE_KEY = (*DOCUMENT_KEY, "run", "paragraph_no", "unwrapped")
# Number of characters to search on each side of a line break for the adjacent words.
_BREAK_CHARACTERS = 100


def find_license_paragraphs(
    docs: DataFrame,
    model: LicenseModel,
    min_probability: float = 0.5,
    min_similarity: float = 0.6,
    separator: str = "\n",
) -> DataFrame:
    """Return the paragraphs classified as licence notices, keyed by document and zero-based ``paragraph_no``.

    A paragraph is returned if it is more likely a notice than not. ``predicted`` is the most likely class, with its
    calibrated ``probability``. ``similarity`` is the highest weighted fraction of any template in that family that the
    paragraph contains. ``family`` is the prediction if both meet their thresholds, and ``unknown`` otherwise.
    Paragraphs are split on the regular expression ``separator``.

    Paragraphs that end mid-sentence may be hard-wrapped lines, so they are also merged and classified together. The
    merged candidate replaces them, using the first line's number, if it is confirmed and matches its family better than
    any individual line, or if no line is a notice on its own.
    """
    run_window = Window.partitionBy(*DOCUMENT_KEY, "run")
    unwrapped = col("unwrapped")
    merged = col("whole")
    is_confirmed = (col("probability") >= min_probability) & (
        col("similarity") >= min_similarity
    )
    max_line_similarity = F.max(
        when(~unwrapped & (col("family") == merged["family"]), col("similarity"))
    ).over(run_window)
    is_better_match = (merged["family"] != UNKNOWN) & (
        merged["similarity"] > zeroifnull(max_line_similarity)
    )
    return (
        _classify_candidates(
            _build_candidates(_extract_line_ngrams(docs, model, separator)), model
        )
        .withColumn("family", when(is_confirmed, col("predicted")).otherwise(UNKNOWN))
        .withColumn(
            "whole",
            F.max(when(unwrapped, struct("family", "similarity"))).over(run_window),
        )
        .withColumn(
            "is_wrapped",
            is_better_match.eqNullSafe(True) | bool_and(unwrapped).over(run_window),
        )
        .filter(unwrapped == col("is_wrapped"))
        .select(
            *DOCUMENT_KEY,
            "paragraph_no",
            "predicted",
            "probability",
            "similarity",
            "family",
        )
    )


def scan_licenses(
    docs: DataFrame, model: LicenseModel, **options: float | str
) -> DataFrame:
    """Return each row's ``doc_id``, ``license``, all confirmed ``families``, and the evidence for ``license``.

    ``license`` is the family of the most probable confirmed notice, with ties going to the earliest. It is ``unknown``
    if no notice is confirmed and ``none`` if there is no notice, as in a null or empty text. Duplicate rows and rows
    with a null id are processed normally, other columns are ignored, and empty input returns no rows.

    ``options`` are passed to ``find_license_paragraphs``.
    """
    is_confirmed = col("family") != UNKNOWN
    evidence = struct("family", "paragraph_no", "probability", "similarity")
    findings = (
        find_license_paragraphs(docs, model, **options)
        .groupBy(*DOCUMENT_KEY)
        .agg(
            max_by(
                evidence, struct(is_confirmed, "probability", -col("paragraph_no"))
            ).alias("best"),
            sort_array(collect_set(when(is_confirmed, col("family")))).alias(
                "families"
            ),
        )
    )
    return join_findings(docs.select("doc_id", "text"), findings).select(
        "doc_id",
        coalesce("best.family", lit(NO_LICENSE)).alias("license"),
        coalesce("families", array()).alias("families"),
        "best.paragraph_no",
        "best.probability",
        "best.similarity",
    )


def _extract_line_ngrams(
    docs: DataFrame, model: LicenseModel, separator: str
) -> DataFrame:
    """Return each line's in-vocabulary ``ngrams`` and ``bridge``, the bigram spanning a mid-sentence line break."""
    texts = select_with_document_key(docs, split("text", separator).alias("lines"))
    lines = texts.select("*", posexplode_outer("lines").alias("paragraph_no", "text"))
    context_chars = lit(_BREAK_CHARACTERS)
    line_end = lower(right("text", context_chars))
    next_start = lower(left(get("lines", col("paragraph_no") + 1), context_chars))
    last_word = reverse(regexp_extract(reverse(line_end), WORD_PATTERN, 0))
    next_word = regexp_extract(next_start, WORD_PATTERN, 0)
    boundary_bigram = when(
        ~right(btrim("text", lit(" \t\r")), lit(1)).isin(".", "!", "?"),
        xxhash64(last_word, next_word),
    )
    ngrams = word_ngrams(
        lines.select(
            *DOCUMENT_KEY, "paragraph_no", boundary_bigram.alias("bridge"), "text"
        )
    )
    # A line with no in-vocabulary n-grams cannot be a notice, so it is safe to drop.
    known_ngrams = ngrams.join(model.weights, "ngram", "left_semi")
    return known_ngrams.groupBy(*DOCUMENT_KEY, "paragraph_no", "bridge").agg(
        collect_set("ngram").alias("ngrams")
    )


def _build_candidates(lines: DataFrame) -> DataFrame:
    """Return one row per ``ngram`` of each line and of each merged ``run`` of wrapped lines (flagged ``unwrapped``)."""
    doc_window = Window.partitionBy(*DOCUMENT_KEY).orderBy("paragraph_no")
    paragraph_no = col("paragraph_no")
    has_continuation = col("bridge").isNotNull() & lead(paragraph_no).over(
        doc_window
    ).eqNullSafe(paragraph_no + 1)
    runs = (
        lines.withColumn("leads_on", has_continuation)
        .withColumn("follows", lag("leads_on", default=False).over(doc_window))
        .withColumn("run", F.max(when(~col("follows"), paragraph_no)).over(doc_window))
        .withColumn(
            "unwrapped",
            explode(array_distinct(array(lit(False), expr("leads_on OR follows")))),
        )
    )
    unwrapped = col("unwrapped")
    ngrams = when(unwrapped, array_append("ngrams", col("bridge"))).otherwise(
        col("ngrams")
    )
    renumbered = runs.withColumn(
        "paragraph_no", when(unwrapped, col("run")).otherwise(paragraph_no)
    )
    return renumbered.select(*_CANDIDATE_KEY, explode(ngrams).alias("ngram")).distinct()


def _classify_candidates(candidates: DataFrame, model: LicenseModel) -> DataFrame:
    """Filter candidates to likely notices, with their ``predicted`` class, ``probability`` and ``similarity``."""
    logits = (
        F.sum(col("weights")[i]) + intercept
        for i, intercept in enumerate(model.intercepts)
    )
    scored = (
        candidates.join(model.weights, "ngram")
        .groupBy(*_CANDIDATE_KEY)
        .agg(array(*logits).alias("logits"), collect_list("ngram").alias("ngrams"))
    )

    def softmax(logit: Column) -> Column:
        return 1 / sum(exp(col("logits")[i] - logit) for i in range(len(model.classes)))

    def compute_containment(template: Column) -> Column:
        matched = F.filter(
            template, lambda entry: array_contains("ngrams", entry["ngram"])
        )
        return aggregate(matched, lit(0.0), lambda total, entry: total + entry["share"])

    max_logit = array_max("logits")
    predicted_class = element_at(
        lit(list(model.classes)), array_position("logits", max_logit).cast("int")
    )
    return (
        scored.filter(softmax(col("logits")[model.classes.index(NO_LICENSE)]) < 0.5)
        .withColumn(
            "family", coalesce(nullif(predicted_class, lit(NO_LICENSE)), lit(UNKNOWN))
        )
        .join(model.templates, "family", "left")
        .select(
            *_CANDIDATE_KEY,
            col("family").alias("predicted"),
            F.round(softmax(max_logit), 6).alias("probability"),
            F.round(
                zeroifnull(array_max(transform("templates", compute_containment))), 6
            ).alias("similarity"),
        )
    )
