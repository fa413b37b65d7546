"""A five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All but the last
preserve their input columns, including extra ones. Every stage processes texts of any length without truncation, and
returns an empty DataFrame for empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, struct, when

from areascore.distributed.scratch import create_scratch_dir, scratch_scope
from areascore.llm.decontamination import drop_contaminated
from areascore.llm.jaccard_join import drop_near_duplicates
from areascore.llm.line_templates import drop_recurring_lines
from areascore.llm.queries import build_packing_manifest, predicted_language, read_table
from areascore.llm.tables import select_with_document_key, small_batches, join_findings


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, has no letters, or matches none of the corpus's labelled languages.

    Texts that tie between languages are kept. Duplicate rows and rows with a null id get no special handling.
    """
    with small_batches(spark):
        rejected_df = select_with_document_key(
            docs.filter(~predicted_language(docs)["accepted"])
        )
        return join_findings(docs, rejected_df, "left_anti").select("row.*")


def remove_boilerplate_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove recurring lines and update ``n_chars``. Documents that contain only such lines are dropped.

    Null and empty texts are kept. So are duplicate rows and other copies, which retain their shared lines for the next
    stage. A passage shared by unrelated documents is kept in the one with the lowest id.
    """
    cleaned_df = drop_recurring_lines(
        docs.select("doc_id", "text", struct("*").alias("document"))
    )
    is_unchanged = col("lines_dropped") == 0
    updated_doc = col("document").withField("text", col("text"))
    if "n_chars" in docs.columns:
        updated_doc = updated_doc.withField(
            "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
        )
    filtered_df = cleaned_df.filter(is_unchanged | col("text").rlike(r"\S"))
    return filtered_df.select(
        when(is_unchanged, col("document")).otherwise(updated_doc).alias("document")
    ).select("document.*")


def keep_one_of_each_class(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping one row with the lowest id per cluster of exact or near duplicates.

    Rows with a null id are kept. Null and blank texts count as duplicates of each other.
    """
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop each row that contains an item from the ``benchmark`` table in ``sf_dir``. Null and empty texts are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows, including duplicates, into 1024-token sequences, one row per segment. Null texts count as empty."""
    return build_packing_manifest(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", remove_boilerplate_lines),
    ("jaccard_join", keep_one_of_each_class),
    ("benchmark_decontamination", remove_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        output_dir = create_scratch_dir(spark)
        with scratch_scope():
            stage(spark, docs, sf_dir).write.mode("append").parquet(output_dir)
        docs = spark.read.parquet(output_dir)
    return docs
