"""Null-safe join, filter and deduplication helpers."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    call_function,
    col,
    count,
    explode,
    expr,
    lit,
    max_by,
    pmod,
    sequence,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)

from areascore.distributed.scratch import materialize
from areascore.distributed.summaries import (
    broadcast_if_small,
    materialize_summary,
    try_broadcast,
    try_collect,
)
from areascore.distributed.tasks import default_num_partitions

_SALTS_PER_TASK = 8
# A Bloom filter with this many 64-bit words, one per row, fits within the broadcast size limit.
_BLOOM_FILTER_WORDS = 1 << 20


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join like ``left.join(right, keys, how)``, except that null keys match. Supports inner and left joins."""
    right_aliases = {key: f"_right_{key}" for key in keys}
    condition = [
        col(key).eqNullSafe(col(alias)) for key, alias in right_aliases.items()
    ]
    return left.join(right.withColumnsRenamed(right_aliases), condition, how).drop(
        *right_aliases.values()
    )


def prefilter(df: DataFrame, wanted: DataFrame) -> DataFrame:
    """Drop rows that cannot match ``wanted``, using pushdown predicates that prune partitions and row groups.

    Each column is filtered independently, so a join is still needed. If ``wanted`` is large, no filter is applied.
    """
    key_rows = try_collect(wanted)
    if key_rows is None:
        return df
    condition = lit(True)
    for name in wanted.columns:
        values = {row[name] for row in key_rows}
        in_values = col(name).isin(sorted(values - {None}))
        condition &= (in_values | col(name).isNull()) if None in values else in_values
    return df.filter(condition)


def matches_any_key(columns: Sequence[str], keys: Iterable[Sequence[str]]) -> Column:
    """Return a predicate that is true when ``columns`` match one of ``keys``. Supports partition pruning.

    Columns are compared as strings, with null treated as the empty string.
    """
    string_exprs = (
        f"coalesce(string(`{name.replace('`', '``')}`), '')" for name in columns
    )
    # Build one SQL expression, as ``isin`` makes several JVM calls per value. Hex literals need no escaping.
    literals = [f"string(X'{'\0'.join(key).encode().hex()}')" for key in keys]
    if not literals:
        return lit(False)
    return expr(
        f"concat_ws(chr(0), {', '.join(string_exprs)}) IN ({', '.join(literals)})"
    )


def semi_join(df: DataFrame, wanted: DataFrame) -> DataFrame:
    """Keep the rows that match a row of ``wanted``, using all of its columns as the join key."""
    wanted = materialize_summary(wanted)
    return null_safe_join(
        prefilter(df, wanted), broadcast_if_small(wanted), wanted.columns, "left_semi"
    )


def anti_join(df: DataFrame, exclude_df: DataFrame) -> DataFrame:
    """Drop the rows that match a row of the materialized ``exclude_df``, using all of its columns as the join key.

    If ``exclude_df`` is too large to broadcast, a Bloom filter of it is broadcast instead. Rows that the filter rules
    out bypass the exact join, so they are scanned twice but never shuffled.
    """
    keys = exclude_df.columns
    if (broadcast_df := try_broadcast(exclude_df)) is not None:
        return null_safe_join(df, broadcast_df, keys, "left_anti")
    key_hash = xxhash64(*keys)
    word_index = pmod(key_hash, lit(_BLOOM_FILTER_WORDS))
    first_bit, second_bit = (
        call_function(
            "shiftleft",
            lit(1).cast("bigint"),
            (shiftrightunsigned(key_hash, shift) % 64).cast("int"),
        )
        for shift in (32, 48)
    )
    bitmask = first_bit.bitwiseOR(second_bit)
    bloom_df = try_broadcast(
        materialize(
            exclude_df.groupBy(word_index.alias("_word")).agg(
                bit_or(bitmask).alias("_bits")
            )
        )
    )
    # Equal values of different types hash differently, so the Bloom filter requires matching key types.
    if bloom_df is None or df.select(*keys).dtypes != exclude_df.dtypes:
        return null_safe_join(df, exclude_df, keys, "left_anti")
    probed_df = df.join(bloom_df, word_index == col("_word"), "left")
    may_match = col("_bits").bitwiseAND(bitmask).eqNullSafe(bitmask)
    candidate_df, unmatched_df = (
        probed_df.filter(condition).select(*df.columns)
        for condition in (may_match, ~may_match)
    )
    return null_safe_join(candidate_df, exclude_df, keys, "left_anti").unionByName(
        unmatched_df
    )


def get_latest_per_key(
    df: DataFrame, key: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Return the latest row per key, ordered by ``order_cols``. Map-side partial aggregation keeps hot keys cheap."""
    payload = struct(*(name for name in df.columns if name not in key))
    # This sort-based aggregate is fastest with the most selective column first. Keys list that column last.
    latest_df = df.groupBy(*reversed(key)).agg(
        max_by(payload, struct(*order_cols)).alias("winner")
    )
    return latest_df.select(*key, "winner.*").select(*df.columns)


def with_key_count(df: DataFrame, key: str, spread_by: str, name: str) -> DataFrame:
    """Add the row count per key as column ``name``. The join is salted by ``spread_by`` to split hot keys."""
    num_salts = _SALTS_PER_TASK * default_num_partitions(df.sparkSession)
    salted_df = df.withColumn("_salt", pmod(xxhash64(spread_by), lit(num_salts)))
    partial_counts = salted_df.groupBy(key, "_salt").agg(count("*").alias(name))
    total_counts = partial_counts.withColumn(
        name, F.sum(name).over(Window.partitionBy(key))
    )
    return null_safe_join(salted_df, total_counts, [key, "_salt"]).drop("_salt")


def outer_join_by_key(
    key: Sequence[str],
    value: str,
    partitioner: Callable[[DataFrame], DataFrame] = lambda df: df,
    /,
    **sides: DataFrame,
) -> DataFrame:
    """Full outer join tables that have one row per key. Each side's ``value`` becomes a column named after the side.

    Implemented as a union and a single aggregation. ``partitioner`` can repartition the union before it is aggregated.
    """
    tagged_dfs = (
        df.select(*key, value, lit(i).alias("side"))
        for i, df in enumerate(sides.values())
    )
    union_df = partitioner(reduce(DataFrame.unionByName, tagged_dfs))
    return union_df.groupBy(*key).agg(
        *(
            F.max(when(col("side") == i, col(value))).alias(side)
            for i, side in enumerate(sides)
        )
    )


def cross_join_axis(df: DataFrame, axis_df: DataFrame) -> DataFrame:
    """Cross join with ``axis_df`` to build a dense grid. Its ``position`` column must number its rows from 1."""
    axis_df = materialize_summary(axis_df)
    positions = sequence(lit(1).cast("bigint"), lit(axis_df.count()))
    # Repartition first: Spark sizes tasks by their input and does not account for the fan-out from explode.
    repartitioned_df = df.repartition(default_num_partitions(df.sparkSession))
    return repartitioned_df.withColumn("position", explode(positions)).join(
        broadcast_if_small(axis_df), "position"
    )
