"""DataFrame utilities shared by multiple operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, lit, pmod, struct, transform, xxhash64

from areascore.distributed.joins import null_safe_join
from areascore.distributed.scratch import materialize, create_scratch_dir, scratch_scope
from areascore.distributed.summaries import broadcast_if_fits

# The join key combines the id and a text hash, so results match the correct row even when ids are null or duplicated.
DOCUMENT_KEY = ("doc_id", "text_key")

_HASH_BUCKETS = 1 << 40
_MAX_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def select_with_document_key(docs: DataFrame, *columns: Column | str) -> DataFrame:
    """Select the ``DOCUMENT_KEY`` columns followed by ``columns``."""
    return docs.select("doc_id", xxhash64("text").alias("text_key"), *columns)


def join_findings(docs: DataFrame, findings: DataFrame, how: str = "left") -> DataFrame:
    """Join findings to documents, nesting the document columns in a ``row`` struct to avoid name collisions."""
    return null_safe_join(
        select_with_document_key(docs, struct("*").alias("row")),
        materialize_lookup(findings),
        DOCUMENT_KEY,
        how,
    )


def materialize_lookup(df: DataFrame) -> DataFrame:
    """Materialize the smaller side of a join. It is broadcast if its measured size allows and shuffled otherwise."""
    return broadcast_if_fits(materialize(df))


def materialize_and_clean_up(
    spark: SparkSession, build_df: Callable[[], DataFrame]
) -> DataFrame:
    """Build and materialize a DataFrame, then immediately delete its intermediate scratch tables."""
    output_dir = create_scratch_dir(spark)
    with scratch_scope():
        df = build_df()
        df.write.mode("append").parquet(output_dir)
    return spark.read.schema(df.schema).parquet(output_dir)


def deduplicate_by_id(df: DataFrame, id_column: str) -> DataFrame:
    """Drop rows with a null id and keep the maximum row per id, in struct order. Only duplicate rows are shuffled."""
    valid_df = df.filter(col(id_column).isNotNull())
    dup_ids = materialize_lookup(
        valid_df.groupBy(id_column).count().filter(col("count") > 1).drop("count")
    )
    if dup_ids.isEmpty():
        return valid_df
    max_rows = (
        valid_df.join(dup_ids, id_column, "left_semi")
        .groupBy(id_column)
        .agg(F.max(struct("*")).alias("row"))
    )
    return valid_df.join(dup_ids, id_column, "left_anti").unionByName(
        max_rows.select("row.*")
    )


@contextmanager
def small_batches(spark: SparkSession) -> Iterator[None]:
    """Temporarily limit Arrow batches sent to Python to a few megabytes, unless the session already sets a limit.

    By default a batch of documents is tens of megabytes, and both the JVM and the worker retain buffers of that size.
    """
    with ExitStack() as stack:
        if spark.conf.get(_MAX_BATCH_BYTES_KEY, None) is None:
            spark.conf.set(_MAX_BATCH_BYTES_KEY, "3m")
            stack.callback(spark.conf.unset, _MAX_BATCH_BYTES_KEY)
        yield


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once per row and pass it to ``func``, for use inside a higher-order array function.

    A separate column would not work: the optimizer inlines it into the lambda, where it is recomputed per element.
    """
    return transform(array(value), func)[0]


def bounded_sample(df: DataFrame, limit: int) -> DataFrame:
    """Sample at most ``limit`` rows deterministically, regardless of partitioning.

    The input rows must be distinct and are scanned twice.
    """
    bucket = pmod(xxhash64(*df.columns), lit(_HASH_BUCKETS))
    # Pre-filter so that each task does not send ``limit`` rows to the final sort and limit.
    fraction = min(1.0, (2 * limit + 100) / max(df.count(), 1))
    return (
        df.filter(bucket < fraction * _HASH_BUCKETS)
        .orderBy(bucket, *df.columns)
        .limit(limit)
    )
