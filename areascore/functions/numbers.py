"""Floating-point helpers: non-finite values, safe means and comparisons that tolerate rounding error."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    count,
    greatest,
    least,
    lit,
    pmod,
    rint,
    when,
    xxhash64,
)

_COMPARISON_DECIMALS = 9


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null so that they do not propagate into means and maxima."""
    return when(F.abs(value) < float("inf"), value)


def comparable(value: Column) -> Column:
    """Round to nine decimals so that results that differ only by summation order compare equal."""
    scale = 10.0**_COMPARISON_DECIMALS
    return rint(value * scale) / scale


def clamp(value: Column, low: Column, high: Column) -> Column:
    """Limit a value to a closed range."""
    return least(greatest(value, low), high)


def bounded_mean(value: Column) -> Column:
    """Return the group mean clamped to the group's range, so that the mean of identical values is exact."""
    return clamp(avg(value), F.min(value), F.max(value))


def null_if_any_null(value: Column, aggregate: Column) -> Column:
    """Return ``aggregate``, or null if any ``value`` in the group is null."""
    return when(count(value) == count("*"), aggregate)


def hash_to_unit_interval(*keys: Column) -> Column:
    """Hash the keys to a pseudo-random number in (0, 1] that is deterministic across task retries."""
    num_steps = 2**53
    return (pmod(xxhash64(*keys), lit(num_steps)) + 1) / num_steps
