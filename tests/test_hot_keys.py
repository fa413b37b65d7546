"""Tests for skewed joins in which a hot key accounts for a third of the rows."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import col, spark_partition_id, when

from areascore.distributed import summaries
from areascore.distributed.hot_keys import skew_join
from areascore.distributed.scratch import materialize
from tests.building import table
from tests.comparing import assert_same_rows


@pytest.mark.parametrize("broadcast_bytes", [0, summaries.MAX_BYTES])
@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
def test_skew_join_matches_regular_join(spark, monkeypatch, how, broadcast_bytes):
    monkeypatch.setattr(summaries, "MAX_BYTES", broadcast_bytes)
    left_df = table(
        spark,
        "own int, key int",
        [(0, 1)] * 40 + [(0, 99)] * 40 + [(0, None)] * 5 + [(1, 2), (2, 3)],
    )
    right_df = materialize(
        table(
            spark,
            "key int, other string",
            [(1, "a"), (1, "b"), (2, "c"), (4, "d"), (None, "e")],
        )
    )
    actual_df = skew_join(left_df, right_df, "key", how=how)
    expected_df = left_df.join(right_df, "key", how)

    assert_same_rows(actual_df, expected_df)
    assert skew_join(left_df.limit(0), right_df, "key", how=how).isEmpty()


def test_distributes_identical_hot_key_rows_across_partitions(
    spark, monkeypatch, setting
):
    monkeypatch.setattr(summaries, "MAX_BYTES", 0)
    setting("spark.sql.adaptive.enabled", "false")
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    setting("spark.sql.shuffle.partitions", "32")
    skewed_df = spark.range(30_000).select(
        when(col("id") % 3 == 0, 0).otherwise(col("id")).alias("key")
    )
    joined_df = skew_join(
        skewed_df, materialize(spark.range(30_000).toDF("key")), "key"
    )
    partition_sizes = [
        row["count"]
        for row in joined_df.groupBy(spark_partition_id()).count().collect()
    ]

    assert sum(partition_sizes) == 30_000
    assert max(partition_sizes) < 3_000
