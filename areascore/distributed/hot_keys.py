"""Joins on skewed keys, such as a very large county or a large group of duplicates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from areascore.distributed.scratch import materialize
from areascore.distributed.summaries import broadcast_if_small, try_broadcast
from areascore.distributed.tasks import default_num_partitions

_SPLITS_PER_TASK = 8


def skew_join(
    df: DataFrame, lookup_df: DataFrame, *keys: str, how: str = "inner"
) -> DataFrame:
    """Join like ``df.join(lookup_df, keys, how)``, splitting hot keys across tasks. Supports inner and left joins.

    ``lookup_df`` should be materialized, and is broadcast if its measured size allows. Otherwise, each hot key in
    ``df`` is salted in proportion to its row count, and its lookup rows are replicated once per salt. Fewer than eight
    keys per task can be hot, so the hot key list is always small. Rows for other keys are not replicated.
    """
    join_keys = list(keys)
    if (broadcast_df := try_broadcast(lookup_df)) is not None:
        return df.join(broadcast_df, join_keys, how)

    df = materialize(df)
    rows_per_salt = max(
        df.count() / (_SPLITS_PER_TASK * default_num_partitions(df.sparkSession)), 1
    )
    salt_counts = df.groupBy(*join_keys).agg(
        ceil(count("*") / rows_per_salt).alias("_salts")
    )
    hot_keys = broadcast_if_small(salt_counts.filter(col("_salts") > 1))
    num_salts = coalesce("_salts", lit(1))
    # File name and row index distinguish even duplicate rows, and are deterministic across task retries.
    hashed_df = df.withColumn(
        "_salt", xxhash64("_metadata.file_name", "_metadata.row_index")
    )
    salted_df = hashed_df.join(hot_keys, join_keys, "left").withColumn(
        "_salt", pmod("_salt", num_salts)
    )
    replicated_df = lookup_df.join(hot_keys, join_keys, "left").withColumn(
        "_salt", explode(sequence(lit(0), num_salts - 1))
    )
    return (
        salted_df.drop("_salts")
        .join(replicated_df.drop("_salts"), [*join_keys, "_salt"], how)
        .drop("_salt")
    )
