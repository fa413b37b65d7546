"""Exact row numbers and ranks for groups of any size.

A window over a whole group sends that group to a single task. Instead, these functions range-partition the rows into
blocks of roughly equal size, regardless of group sizes and ties. Each block is numbered independently, and a summary
with one row per group and block supplies its offset.

The numbering and ranking functions add ``position`` (1-based) and ``group_size`` to their input. They scan it twice,
first to sample the range boundaries, so materialize any input that is expensive to recompute.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lag,
    monotonically_increasing_id,
    rank,
    spark_partition_id,
    when,
)

from areascore.distributed.joins import null_safe_join
from areascore.distributed.scratch import materialize
from areascore.distributed.summaries import broadcast_if_small
from areascore.distributed.tasks import default_num_partitions


def add_row_number(
    df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[Column | str]
) -> DataFrame:
    """Number each group's rows like ``row_number``. End ``order_cols`` with a unique column so ties can span blocks."""
    sort_keys = [*group_cols, *order_cols]
    sorted_df = df.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    blocks = materialize(
        sorted_df.withColumns(
            {"_block": spark_partition_id(), "_serial": monotonically_increasing_id()}
        )
    )
    summary = _summarize_blocks(
        blocks, group_cols, count("*"), F.min("_serial").alias("_first_serial")
    )
    position = col("_before") + col("_serial") - col("_first_serial") + 1
    return _add_global_position(df.columns, blocks, summary, group_cols, position)


def add_run_positions(
    runs: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    length_col: str,
) -> DataFrame:
    """Add the start ``position`` of each run-length encoded row. ``length_col`` holds the run length."""
    running_window = (
        Window.partitionBy(*group_cols, "_block")
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    blocks = materialize(
        assign_range_blocks(runs, [*group_cols, *order_cols]).withColumn(
            "_through", F.sum(length_col).over(running_window)
        )
    )
    summary = _summarize_blocks(blocks, group_cols, F.sum(length_col))
    position = col("_before") + col("_through") - col(length_col) + 1
    return _add_global_position(runs.columns, blocks, summary, group_cols, position)


def add_rank(
    df: DataFrame, group_cols: Sequence[str], sort_key: Column, spread_by: str
) -> DataFrame:
    """Rank each group's rows by an ascending, non-null ``sort_key``. As with ``rank``, ties share the lowest position.

    ``spread_by`` names a column that differs between tied rows, so that a large set of ties can span several blocks.
    """
    block_window = Window.partitionBy(*group_cols, "_block").orderBy("_key")
    partitioned_df = assign_range_blocks(
        df.withColumn("_key", sort_key), [*group_cols, "_key", spread_by]
    )
    blocks = materialize(partitioned_df.withColumn("_rank", rank().over(block_window)))

    boundary_aggs = (
        F.min("_key").alias("_first_key"),
        F.max("_key").alias("_last_key"),
        F.max("_rank").alias("_last_rank"),
    )
    last_tie_start = F.min(col("_before") + col("_last_rank")).over(
        Window.partitionBy(*group_cols, "_last_key")
    )
    group_window = Window.partitionBy(*group_cols).orderBy("_block")
    continues_tie = lag("_last_key").over(group_window) == col("_first_key")
    summary = (
        _summarize_blocks(blocks, group_cols, count("*"), *boundary_aggs)
        .withColumn("_last_tie_start", last_tie_start)
        .withColumn(
            "_carried", when(continues_tie, lag("_last_tie_start").over(group_window))
        )
    )
    position = coalesce(
        when(col("_rank") == 1, col("_carried")), col("_before") + col("_rank")
    )
    return _add_global_position(df.columns, blocks, summary, group_cols, position)


def assign_range_blocks(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Range-partition by ``keys`` and add the partition ID as ``_block``.

    The range boundaries are sampled, so materialize the result before reading it more than once.
    """
    blocks = df.repartitionByRange(*keys).withColumn("_block", spark_partition_id())
    # Spark does not know the rows are already partitioned by block, so a window would hash several into one task.
    return blocks.repartitionById(default_num_partitions(df.sparkSession), "_block")


def _summarize_blocks(
    blocks: DataFrame, group_cols: Sequence[str], size_agg: Column, *extra_aggs: Column
) -> DataFrame:
    group_window = Window.partitionBy(*group_cols)
    return (
        blocks.groupBy(*group_cols, "_block")
        .agg(size_agg.alias("_size"), *extra_aggs)
        .withColumn(
            "_before",
            F.sum("_size").over(group_window.orderBy("_block")) - col("_size"),
        )
        .withColumn("group_size", F.sum("_size").over(group_window))
    )


def _add_global_position(
    columns: Sequence[str],
    blocks: DataFrame,
    summary: DataFrame,
    group_cols: Sequence[str],
    position: Column,
) -> DataFrame:
    joined_df = null_safe_join(
        blocks, broadcast_if_small(summary), [*group_cols, "_block"]
    )
    return joined_df.select(*columns, position.alias("position"), "group_size")
