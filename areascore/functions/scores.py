"""Scoring expressions: log transforms, indicator directions and min-max scaling to 0-100."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, log, try_divide, when

from areascore.functions.numbers import comparable
from areascore.vocabulary import HIGHER_IS_BETTER, LOWER_IS_BETTER


def is_valid_flag(flag: Column) -> Column:
    """Check whether a catalog flag is 0 or 1. A null flag yields false, not null."""
    return coalesce(flag.isin(0, 1), lit(False))


def log_if_flagged(value: Column, flag: Column) -> Column:
    """Take the natural logarithm where the flag is 1. Returns null if the flag is null or the log is undefined."""
    return when(flag == 1, log(value)).when(flag.isNotNull(), value)


def min_max_score(value: Column, lo: Column, hi: Column, direction: Column) -> Column:
    """Min-max scale a value so that the worst bound scores 0 and the best scores 100.

    Equal bounds and an unknown direction both score 0, even for a null value.
    """
    from_worst = when(direction == LOWER_IS_BETTER, hi - value).otherwise(value - lo)
    return when((lo == hi) | ~is_valid_flag(direction), 0.0).otherwise(
        100 * try_divide(from_worst, hi - lo)
    )


def label_difference(
    difference: Column, direction: Column, *, good: str, bad: str, level: str
) -> Column:
    """Label a difference according to the indicator's direction, or return null if the direction is unknown."""
    is_good = (difference > 0) == (direction == HIGHER_IS_BETTER)
    return when(
        is_valid_flag(direction),
        when(comparable(difference) == 0, level).when(is_good, good).otherwise(bad),
    )
