"""Exact quantiles for groups of any size, without a full sort."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    floor,
    greatest,
    least,
    percentile_approx,
    struct,
    when,
)

from areascore.distributed.joins import null_safe_join
from areascore.distributed.ordering import add_run_positions
from areascore.distributed.summaries import broadcast_if_small

# The sketch's relative rank error is at most 1 / _SKETCH_ACCURACY. With at least _MIN_GROUP_SIZE values, a margin of
# four times that error contains both values a quantile is interpolated from. Smaller groups are fully sorted.
_SKETCH_ACCURACY = 1000
_BRACKET_MARGIN = 4 / _SKETCH_ACCURACY
_MIN_GROUP_SIZE = 2 * _SKETCH_ACCURACY


def exact_quantiles(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    wanted: Mapping[str, float],
) -> DataFrame:
    """Compute interpolated quantiles per group. ``wanted`` maps output columns to probabilities. Scans ``df`` twice.

    An approximate sketch brackets each quantile. Values outside all brackets only need to be counted, so they are
    snapped down to the upper bound of the preceding bracket. This preserves order and leaves few distinct values to
    sort.
    """
    non_null_df = df.select(*group_cols, value_col).dropna(subset=value_col)
    brackets = non_null_df.groupBy(*group_cols).agg(
        quantile_brackets(value_col, wanted).alias("_brackets")
    )
    value_counts = (
        null_safe_join(non_null_df, broadcast_if_small(brackets), group_cols)
        .groupBy(
            *group_cols,
            snap_to_brackets(col(value_col), col("_brackets"), wanted).alias(value_col),
        )
        .agg(count("*").alias("_times"))
    )
    return quantiles_from_counts(value_counts, group_cols, value_col, "_times", wanted)


def quantiles_from_counts(
    value_counts: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    count_col: str,
    wanted: Mapping[str, float],
) -> DataFrame:
    """Compute interpolated quantiles per group from distinct values and their frequencies in ``count_col``."""
    ranked_df = add_run_positions(value_counts, group_cols, [value_col], count_col)
    return ranked_df.groupBy(*group_cols).agg(
        *(quantile(value_col, p).alias(name) for name, p in wanted.items())
    )


def quantile(value_col: str, probability: float) -> Column:
    """Return an interpolated quantile aggregate, for rows numbered by ``ordering`` in ascending ``value_col`` order."""
    target_rank = 1 + (col("group_size") - 1) * probability
    lower = F.max(when(col("position") <= floor(target_rank), col(value_col)))
    upper = F.max(when(col("position") <= ceil(target_rank), col(value_col)))
    return lower + F.max(target_rank - floor(target_rank)) * (upper - lower)


def quantile_brackets(value_col: str, wanted: Mapping[str, float]) -> Column:
    """Return an aggregate of the minimum and the lower and upper bounds around each quantile. Null for small groups."""
    probabilities = [
        bound
        for p in wanted.values()
        for bound in (max(p - _BRACKET_MARGIN, 0.0), min(p + _BRACKET_MARGIN, 1.0))
    ]
    brackets = struct(
        F.min(value_col).alias("least"),
        percentile_approx(value_col, probabilities, _SKETCH_ACCURACY).alias("ends"),
    )
    return when(count(value_col) >= _MIN_GROUP_SIZE, brackets)


def snap_to_brackets(
    value: Column, brackets: Column, wanted: Mapping[str, float]
) -> Column:
    """Snap a value outside all brackets down to the preceding bracket's upper bound, or to the minimum if none.

    The value is unchanged if it is null or ``brackets`` is null.
    """
    bounds = brackets["ends"]
    candidates = (
        when(value >= bounds[i], least(value, bounds[i + 1]))
        for i in range(0, 2 * len(wanted), 2)
    )
    return when(brackets.isNull() | value.isNull(), value).otherwise(
        greatest(brackets["least"], *candidates)
    )
