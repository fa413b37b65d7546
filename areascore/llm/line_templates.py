"""Remove boilerplate lines using a fixed-depth log-template parse tree (based on Drain; He et al., 2017).

Each line is routed to a leaf by its token count and then by its leading tokens; tokens containing a digit are masked up
front. Within a leaf, positions where lines differ also become wildcards. A sequential parser would find these by
merging lines into templates one at a time. This implementation counts tokens per position in each leaf instead, so the
result is independent of line order and a leaf of any size is distributed across all tasks. A line that matches no
template in its leaf becomes its own template, with no wildcards.

Duplicates of a document share all their templates and count once towards a template's document frequency. A widely
copied article is therefore not mistaken for boilerplate, and is left intact for document deduplication.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_size,
    arrow_udf,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count_distinct,
    explode,
    get,
    inline,
    least,
    lit,
    min_by,
    octet_length,
    posexplode,
    regexp_replace,
    repeat,
    replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substring_index,
    transform,
    trim,
    when,
    xxhash64,
    zeroifnull,
)

from areascore.distributed.hot_keys import skew_join
from areascore.distributed.scratch import materialize
from areascore.llm.components import merge_groups
from areascore.llm.shingles import SUMMARY_TYPE, sketch_similarity, summarise
from areascore.llm.tables import (
    DOCUMENT_KEY,
    select_with_document_key,
    bind_once,
    small_batches,
    materialize_and_clean_up,
    join_findings,
)
from areascore.llm.text import map_texts

WILDCARD = "<*>"

_TOKEN_WITH_DIGIT = r"(?<!\S)[^\s\d]*+\d\S*+"
_PLAIN_WORD = r"(?<!\S)[^\s\d\p{L}]*+\p{L}[^\s\d]*+(?!\S)"
_SHINGLE_WORDS = 5


@dataclass(frozen=True)
class TemplateRules:
    """Thresholds for grouping lines into templates and classifying templates as boilerplate.

    ``leading_tokens`` is the depth of the tree below the token-count level. At least a ``min_similarity`` fraction of
    the remaining tokens must be constant. A template is recurring if it appears in at least ``min_documents`` unrelated
    texts. A line of ``passage_words`` or more words is a passage, and counts as content however often it recurs.

    Texts are related (near-duplicates) if the estimated Jaccard similarity of their word shingles is at least
    ``copy_similarity``. The default is roughly the similarity between two copies that each have 0.8 similarity to the
    original. Near-duplicate detection can only prevent lines from being removed.
    """

    leading_tokens: int = 2
    min_similarity: float = 0.5
    min_documents: int = 8
    passage_words: int = 30
    copy_similarity: float = 0.64


def find_recurring_lines(
    docs: DataFrame, rules: TemplateRules = TemplateRules()
) -> DataFrame:
    """Return the lines whose template appears in enough distinct texts, for inspecting the learned templates.

    Near-duplicates are counted separately. The output has the document key, zero-based ``line_no``, the ``template``
    and its document frequency in ``documents``.
    """
    lines = materialize(_assign_leaves(docs, rules.leading_tokens), compression="zstd")
    parsed = skew_join(
        lines.select(*DOCUMENT_KEY, "line_no", "shape_key"),
        _build_templates(lines, rules),
        "shape_key",
    )
    recurring = materialize(_filter_recurring(parsed, "template_key", rules))
    return skew_join(parsed, recurring, "template_key").drop(
        "shape_key", "template_key"
    )


def drop_recurring_lines(
    docs: DataFrame, rules: TemplateRules = TemplateRules()
) -> DataFrame:
    """Remove boilerplate and duplicate lines from ``text``, and add (or replace) ``lines_dropped``.

    A short line with a recurring template is removed from every document. A passage with a recurring template is kept
    only in the first document containing it (lowest id, nulls last) and in that document's exact and near-duplicates.
    The same applies to any other line that appears verbatim, digits included, in two or more texts. No passage is ever
    removed from the corpus entirely.

    Every row is returned, including duplicate rows and null ids, with its other columns unchanged; empty input returns
    no rows. Lines are split on ``\\n`` and may be of any length. Blank lines, null texts and empty texts are preserved;
    a text whose lines are all removed becomes empty. Digits are not masked in lines without a plain word, such as a row
    of numbers.
    """
    shared_lines = materialize_and_clean_up(
        docs.sparkSession, lambda: _find_shared_lines(docs, rules)
    )
    clusters = materialize_and_clean_up(
        docs.sparkSession, lambda: _group_related_texts(docs, shared_lines, rules)
    )
    joined = skew_join(shared_lines, clusters, "text_key", how="left")
    clustered_lines = materialize(
        joined.withColumn("family", coalesce("family", "text_key"))
    )
    recurring = materialize(
        _filter_recurring(clustered_lines, "template_key", rules, holder="family")
    )

    is_recurring = col("documents").isNotNull()
    lines_with_counts = skew_join(
        clustered_lines, recurring, "template_key", how="left"
    )
    is_boilerplate = is_recurring & (col("width") < rules.passage_words)
    dedup_key = when(is_recurring, col("template_key")).otherwise(col("line_key"))
    content_lines = lines_with_counts.filter(~is_boilerplate).withColumn(
        "repeat_key", dedup_key
    )
    first_clusters = materialize(
        content_lines.groupBy("repeat_key").agg(
            _first_by_document("family").alias("first_family")
        )
    )
    duplicates = skew_join(content_lines, first_clusters, "repeat_key").filter(
        col("family") != col("first_family")
    )

    key_columns = [*DOCUMENT_KEY, "line_no"]
    dropped = (
        lines_with_counts.filter(is_boilerplate)
        .select(*key_columns)
        .union(duplicates.select(*key_columns))
    )
    return _remove_lines(
        docs,
        dropped.groupBy(*DOCUMENT_KEY).agg(collect_set("line_no").alias("dropped")),
    )


def _remove_lines(docs: DataFrame, findings: DataFrame) -> DataFrame:
    lines = when(col("dropped").isNotNull(), split("row.text", "\n"))
    kept_line_nos = array_except(sequence(lit(0), size("lines") - 1), "dropped")
    cleaned_text = coalesce(
        array_join(
            transform(kept_line_nos, lambda line_no: col("lines")[line_no]), "\n"
        ),
        "row.text",
    )
    dropped_count = zeroifnull(array_size("dropped"))
    cleaned_row = (
        col("row")
        .withField("text", cleaned_text)
        .withField("lines_dropped", dropped_count)
    )
    return (
        join_findings(docs, findings)
        .withColumn("lines", lines)
        .select(inline(array(cleaned_row)))
    )


def _find_shared_lines(docs: DataFrame, rules: TemplateRules) -> DataFrame:
    """Return the lines whose template appears in two or more distinct texts."""
    lines = materialize(_assign_leaves(docs, rules.leading_tokens), compression="zstd")
    templates = _build_templates(lines, rules).drop("template")
    parsed = skew_join(
        lines.drop("leaf", "shape"), templates, "shape_key", how="left"
    ).select(
        *DOCUMENT_KEY,
        "line_no",
        "width",
        "line_key",
        coalesce("template_key", "line_key").alias("template_key"),
    )
    template_flags = parsed.groupBy("template_key").agg(
        (F.min("text_key") < F.max("text_key")).alias("differ")
    )
    shared_keys = materialize(template_flags.filter("differ").drop("differ"))
    return skew_join(parsed, shared_keys, "template_key", how="left_semi")


def _group_related_texts(
    docs: DataFrame, shared_lines: DataFrame, rules: TemplateRules
) -> DataFrame:
    """Cluster near-duplicate texts by ``family``, comparing each only with the first text for each of its templates."""
    summary = map_texts(
        col("text"),
        partial(summarise, width=_SHINGLE_WORDS),
        SUMMARY_TYPE,
        max_bytes=1 << 19,
    )
    with small_batches(docs.sparkSession):
        sketches = materialize(
            select_with_document_key(docs, summary["sketch"].alias("sketch"))
            .drop("doc_id")
            .distinct()
        )
    first_texts = materialize(
        shared_lines.groupBy("template_key").agg(
            _first_by_document("text_key").alias("first_text")
        )
    )
    text_pairs = skew_join(
        shared_lines.select("template_key", "text_key"), first_texts, "template_key"
    ).drop("template_key")
    candidate_pairs = materialize(
        text_pairs.filter(col("text_key") != col("first_text")).distinct()
    )
    first_sketches = sketches.toDF("first_text", "first_sketch").join(
        candidate_pairs.select("first_text").distinct(), "first_text"
    )
    sketch_pairs = skew_join(
        candidate_pairs.join(sketches, "text_key"),
        materialize(first_sketches),
        "first_text",
    )
    similar_pairs = sketch_pairs.filter(
        arrow_udf(sketch_similarity, "double")("sketch", "first_sketch")
        >= rules.copy_similarity
    )
    members = similar_pairs.select(
        explode(array("text_key", "first_text")), "first_text"
    ).toDF("node", "group")
    return merge_groups(materialize(members.distinct())).toDF("text_key", "family")


def _first_by_document(column: str) -> Column:
    return min_by(column, struct(col("doc_id").isNull(), *DOCUMENT_KEY))


def _assign_leaves(docs: DataFrame, depth: int) -> DataFrame:
    """Return each non-blank line's ``leaf``, digit-masked ``shape``, and hash keys of its masked and unmasked forms."""
    line = col("line")
    plain = col("plain")
    shape = col("shape")
    # Most lines have no digits and only single spaces, so they can skip normalisation and masking.
    needs_normalising = (
        line.rlike(r"[\d\t-\r]")
        | line.contains("  ")
        | line.startswith(" ")
        | line.endswith(" ")
    )
    normalised = trim(regexp_replace(line, r"\s+", " "))
    masked = regexp_replace(plain, _TOKEN_WITH_DIGIT, WILDCARD)
    return (
        select_with_document_key(docs, "text")
        .select(*DOCUMENT_KEY, posexplode(split("text", "\n")).alias("line_no", "line"))
        .filter(line.rlike(r"\S"))
        .withColumn("irregular", needs_normalising)
        .withColumn("plain", when(col("irregular"), normalised).otherwise(line))
        .withColumn(
            "shape",
            when(col("irregular") & plain.rlike(_PLAIN_WORD), masked).otherwise(plain),
        )
        .withColumn(
            "width", octet_length(plain) - octet_length(replace(plain, lit(" "))) + 1
        )
        .withColumn("leaf", xxhash64("width", substring_index(shape, " ", depth)))
        .withColumns({"line_key": xxhash64(plain), "shape_key": xxhash64(shape)})
        .drop("line", "irregular", "plain")
    )


def _build_templates(lines: DataFrame, rules: TemplateRules) -> DataFrame:
    """Materialize templates for leaves with enough distinct texts to tell constant fields from variable ones."""
    frequent_leaves = materialize(
        _filter_recurring(lines, "leaf", rules).select("leaf")
    )
    shapes = lines.select("text_key", "leaf", "shape_key", "shape")
    return materialize(
        _generalise_lines(
            skew_join(shapes, frequent_leaves, "leaf", how="left_semi"), rules
        )
    )


def _filter_recurring(
    lines: DataFrame, key: str, rules: TemplateRules, holder: str = "text_key"
) -> DataFrame:
    doc_counts = lines.groupBy(key).agg(count_distinct(holder).alias("documents"))
    return doc_counts.filter(col("documents") >= rules.min_documents)


def _generalise_lines(candidates: DataFrame, rules: TemplateRules) -> DataFrame:
    """Return the template of each distinct line that shares enough tokens with the other lines in its leaf."""
    shapes = candidates.groupBy("leaf", "shape_key", "shape").agg(
        count_distinct("text_key").alias("documents")
    )
    fields = (
        materialize(shapes)
        .withColumn("tokens", split("shape", " "))
        .withColumn("width", size("tokens"))
        .select(
            "leaf",
            "shape_key",
            "documents",
            "width",
            posexplode("tokens").alias("place", "token"),
        )
        .withColumn("field", xxhash64("leaf", "place", "token"))
    )
    support = fields.groupBy("field").agg(F.sum("documents").alias("support"))
    frequent_fields = (
        skew_join(
            fields,
            materialize(support.filter(col("support") >= rules.min_documents)),
            "field",
        )
        .groupBy("shape_key", "width")
        .agg(
            sort_array(collect_list(struct("place", "token", "support"))).alias(
                "shared"
            )
        )
    )
    prefix_length = least("width", lit(rules.leading_tokens))
    min_constants = (
        prefix_length + ceil((col("width") - prefix_length) * rules.min_similarity)
    ).cast("int")
    # A frequent token can still be variable, like a weekday. Treat it as such if most of the template's lines lack it.
    template_support = get(sort_array("shared.support", asc=False), min_constants - 1)
    constants = bind_once(
        template_support,
        lambda total: F.filter("shared", lambda field: 2 * field["support"] > total),
    )
    return (
        frequent_fields.filter(size("shared") >= min_constants)
        .withColumn("constants", constants)
        .select(
            "shape_key",
            _format_template(col("constants"), col("width")).alias("template"),
        )
        .withColumn("template_key", xxhash64("template"))
    )


def _format_template(constants: Column, width: Column) -> Column:
    def append_wildcards(field: Column, index: Column) -> Column:
        next_position = coalesce(get(constants, index + 1)["place"], width)
        return concat(
            field["token"],
            repeat(lit(f" {WILDCARD}"), next_position - field["place"] - 1),
        )

    return array_join(transform(constants, append_wildcards), " ")
