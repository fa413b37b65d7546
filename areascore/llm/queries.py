"""Predefined queries that each run one operator, with default parameters, on a full table from a data directory."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, lit, posexplode

from areascore.distributed.scratch import materialize
from areascore.llm.decontamination import flag_contamination
from areascore.llm.embedding_dedup import find_embedding_components
from areascore.llm.exact_search import build_index, quantise, search_top_k
from areascore.llm.example_pages import generate_example_pages
from areascore.llm.example_urls import generate_example_urls
from areascore.llm.html_extraction import extract_main_text, train_block_tree
from areascore.llm.jaccard_join import find_similarity_classes
from areascore.llm.language import train_language_profiles
from areascore.llm.lexical_search import search_documents
from areascore.llm.license_model import load_builtin_notices, train_license_model
from areascore.llm.license_scan import scan_licenses
from areascore.llm.line_templates import drop_recurring_lines
from areascore.llm.packing import pack_documents
from areascore.llm.quality import grade_documents, train_quality_model
from areascore.llm.url_filter import UrlRule, classify_urls, train_url_model
from areascore.llm.whitening import (
    fit_whitening,
    identity_error,
    quantize_embeddings,
    whiten,
)

TOKENIZER_FILE = "byte_bpe_50k.json"
URL_RULES = (
    UrlRule("block", "net", "/"),
    UrlRule("allow", "example.net", "/en/"),
    UrlRule("block", "example.com", "/de/"),
    UrlRule("allow", "org", "/fr/"),
)

# Brute-force DuckDB reference query for ``exact_top_k``.
TOP_INNER_PRODUCTS_SQL = """
WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(1024 * x::DOUBLE)) AS vector
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: x IS NULL OR NOT isfinite(x))) = 0
), scored AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_dot_product(q.vector, c.vector)::BIGINT AS score
    FROM vectors q JOIN vectors c ON q.vec_id <> c.vec_id
    WHERE q.vec_id % 100 = 0
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank, vec_id, score
FROM scored
QUALIFY rank <= 10
"""

# Brute-force DuckDB reference query for ``embedding_near_dedup``. Results match if the operator finds every link.
COSINE_COMPONENTS_SQL = """
WITH RECURSIVE vectors AS (
    SELECT vec_id, label, embedding::DOUBLE[] AS vector
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: x IS NULL OR NOT isfinite(x))) = 0
      AND len(list_filter(embedding, lambda x: x <> 0)) > 0
), links AS MATERIALIZED (
    SELECT a.vec_id, b.vec_id AS partner
    FROM vectors a JOIN vectors b ON a.label = b.label AND a.vec_id <> b.vec_id
    WHERE list_cosine_similarity(a.vector, b.vector) >= 0.98
), reached AS (
    SELECT vec_id, vec_id AS origin FROM embeddings
    UNION
    SELECT partner, origin FROM reached JOIN links USING (vec_id) WHERE origin < partner
)
SELECT vec_id, (SELECT count(*) FROM links WHERE links.vec_id = reached.vec_id) AS n_links,
       min(origin) AS component_id, vec_id = min(origin) AS kept
FROM reached
GROUP BY vec_id
"""

# Single-join DuckDB reference query for ``ranked_lexical_search``.
TOP_BM25_SCORES_SQL = r"""
WITH texts AS (
    SELECT true AS is_document, doc_id AS id, text FROM documents
    UNION ALL
    SELECT false, item_id, text FROM benchmark
), terms AS (
    SELECT is_document, id, unnest(regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+'
    )) AS term
    FROM texts
), postings AS MATERIALIZED (
    SELECT id AS doc_id, term, count(*) AS tf, sum(count(*)) OVER (PARTITION BY id) AS length,
           count(*) OVER (PARTITION BY term) AS df
    FROM terms WHERE is_document GROUP BY id, term
), corpus AS (
    SELECT count(DISTINCT doc_id) AS size, sum(tf) AS total_length FROM postings
), scored AS (
    SELECT item_id, doc_id, sum(
        floor(1000 * ln((2 * size + 2) / (2 * df + 1)))::BIGINT
        * ((1000000000 * tf) // (1000 * tf + 8 * (10 + (90 * length * size) // total_length)))
    )::BIGINT AS score
    FROM (SELECT DISTINCT id AS item_id, term FROM terms WHERE NOT is_document) JOIN postings USING (term), corpus
    GROUP BY item_id, doc_id
)
SELECT item_id, (row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id))::INT AS rank, doc_id, score
FROM scored
WHERE score > 0
QUALIFY rank <= 10
"""


def url_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page URL using ``URL_RULES``, falling back to a tree model trained on example sites."""
    return classify_urls(
        read_table(spark, data_dir, "pages"),
        train_url_model(generate_example_urls(spark)),
        URL_RULES,
    )


def html_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page using a decision tree trained on the built-in example layouts."""
    return extract_main_text(
        read_table(spark, data_dir, "pages"),
        train_block_tree(generate_example_pages(spark)),
    )


def quality_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grade each document from 0 to 2 (one point each for high quality and non-toxicity) and keep the top grade."""
    docs = read_table(spark, data_dir, "documents")
    labels = read_table(spark, data_dir, "labels").withColumn(
        "grade", col("quality") + 1 - col("toxic")
    )
    model = train_quality_model(docs, labels)
    return grade_documents(docs, model, min_grade=model.grades[-1])


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the license declared in each document using a classifier trained on the built-in notices."""
    return scan_licenses(
        read_table(spark, data_dir, "documents"),
        train_license_model(load_builtin_notices(spark)),
    )


def jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate class and link count, using five-word shingles and a 0.8 threshold."""
    return find_similarity_classes(read_table(spark, data_dir, "documents")).select(
        "doc_id", "class_id", "links"
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines whose template recurs across the corpus from each document's text."""
    return drop_recurring_lines(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of every document using a model trained on the 80% training split."""
    docs = read_table(spark, data_dir, "documents")
    predictions = docs.select(
        "doc_id",
        _is_held_out().alias("held_out"),
        predicted_language(docs).alias("language"),
    )
    return predictions.select("doc_id", "held_out", "language.*")


def sequence_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into 1024-token sequences and return each segment's position and checksum."""
    return build_packing_manifest(read_table(spark, data_dir, "documents"))


def benchmark_decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item, either verbatim or with substituted values."""
    return flag_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )


def exact_top_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 10 neighbors by inner product for each embedding whose id is divisible by 100."""
    vectors = materialize(quantise(read_table(spark, data_dir, "embeddings")))
    return search_top_k(build_index(vectors), vectors.filter(col("vec_id") % 100 == 0))


def embedding_whitening(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whiten all embeddings using the top four principal components of the distinct vectors.

    Returns one row per vector and component.
    """
    vectors = materialize(
        quantize_embeddings(read_table(spark, data_dir, "embeddings"))
    )
    distinct_vectors = materialize(vectors.select("vector").distinct())
    model = fit_whitening(distinct_vectors, components=4)
    exploded = whiten(vectors, model).select(
        "vec_id", "deviation", posexplode("whitened").alias("at", "whitened")
    )
    return exploded.select(
        "vec_id",
        (col("at") + 1).alias("component"),
        lit(model.count).cast("bigint").alias("n"),
        "deviation",
        "whitened",
        lit(model.explained)[col("at")].alias("explained"),
        lit(identity_error(distinct_vectors, model)).alias("identity_error"),
    )


def embedding_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link same-label embeddings with cosine similarity >= 0.98 and keep the lowest id per connected component."""
    return find_embedding_components(read_table(spark, data_dir, "embeddings"))


def ranked_lexical_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 10 documents by BM25 score for each benchmark item."""
    return search_documents(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<name>.parquet`` from the data directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def predicted_language(docs: DataFrame) -> Column:
    """Fit language profiles on the training split and return an expression that predicts the language of ``text``."""
    return train_language_profiles(docs.filter(~_is_held_out())).identify(col("text"))


def build_packing_manifest(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents and replace each segment's token ids with their CRC-32 checksum.

    ``tokenizer_dir`` defaults to ``$TOKENIZER_DIR``.
    """
    segments = pack_documents(
        docs, os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    )
    return segments.withColumn("ids", crc32("ids")).withColumnRenamed(
        "ids", "ids_crc32"
    )


def _is_held_out() -> Column:
    """Hold out 20% of documents by id hash. A null id evaluates to null, which excludes the document from training."""
    return crc32(col("doc_id").cast("string")) % 5 == 0
