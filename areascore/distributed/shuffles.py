"""Shuffles that bound the number of narrow rows per task, so that sorts and aggregations stay in memory.

Spark sizes tasks by compressed bytes. A cell takes four bytes in Parquet but hundreds in a sort, so tasks
sized that way spill to disk on large tables.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    lit,
    monotonically_increasing_id,
    pmod,
    xxhash64,
    zeroifnull,
)

from areascore.distributed.joins import null_safe_join
from areascore.distributed.summaries import broadcast_if_small, materialize_summary

ROWS_PER_TASK = 1_000_000
# Rows are counted per hash bucket. A bucket over ROWS_PER_TASK and several times the mean size indicates a hot key.
_HASH_BUCKETS = 4096
_HOT_KEY_FRACTION = 4 / _HASH_BUCKETS


def estimate_num_partitions(spark: SparkSession, row_count: int) -> int:
    """Return the number of partitions needed for ``row_count`` rows, rounded up to a multiple of the core count."""
    cores = spark.sparkContext.defaultParallelism
    return cores * max(math.ceil(row_count / (cores * ROWS_PER_TASK)), 1)


def spread(
    rows: DataFrame, row_count: int, *keys: Column | str, in_ranges: bool = False
) -> DataFrame:
    """Hash- or range-partition about ``row_count`` rows by ``keys``. Spark picks the partition count for small inputs."""
    partition_args = (
        [estimate_num_partitions(rows.sparkSession, row_count)]
        if row_count > ROWS_PER_TASK
        else []
    )
    return (
        rows.repartitionByRange(*partition_args, *keys)
        if in_ranges
        else rows.repartition(*partition_args, *keys)
    )


def try_repartition(
    rows: DataFrame, *keys: str, in_ranges: bool = False
) -> DataFrame | None:
    """Count and repartition the rows ahead of a high-cardinality aggregation, using a subset of its grouping keys.

    Returns None if the input is small or has a hot key. Partial aggregation before the shuffle works better then.
    """
    bucket_counts = rows.groupBy(pmod(xxhash64(*keys), lit(_HASH_BUCKETS))).count()
    total_rows, max_bucket_rows = bucket_counts.agg(
        zeroifnull(F.sum("count")), F.max("count")
    ).first()
    if total_rows <= ROWS_PER_TASK or max_bucket_rows > max(
        ROWS_PER_TASK, _HOT_KEY_FRACTION * total_rows
    ):
        return None
    return spread(rows, total_rows, *keys, in_ranges=in_ranges)


def repartition_if_large(rows: DataFrame, *keys: str) -> DataFrame:
    """Like ``try_repartition``, but return the input unchanged if it is small or has a hot key."""
    return try_repartition(rows, *keys) or rows


def shuffle_with_dictionary_encoding(
    rows: DataFrame,
    encode_cols: Sequence[str],
    shuffle_fn: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Apply ``shuffle_fn`` with ``encode_cols`` temporarily replaced by one integer ID, if their cardinality is low."""
    dictionary_df = materialize_summary(
        rows.select(*encode_cols)
        .distinct()
        .withColumn("_entry", monotonically_increasing_id())
    )
    if not dictionary_df.isLocal():
        return shuffle_fn(rows)
    dictionary_df = broadcast_if_small(dictionary_df)
    return (
        shuffle_fn(null_safe_join(rows, dictionary_df, encode_cols).drop(*encode_cols))
        .join(dictionary_df, "_entry")
        .select(*rows.columns)
    )
