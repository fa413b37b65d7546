"""Arithmetic on short numeric arrays, such as a county's values or an area's theme profile."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array_max,
    array_min,
    array_position,
    get,
    lit,
    size,
    sort_array,
    try_divide,
    zip_with,
)

from areascore.functions.numbers import clamp


def array_sum(values: Column) -> Column:
    """Sum the elements from first to last."""
    return aggregate(values, lit(0.0), lambda acc, x: acc + x)


def array_mean(values: Column) -> Column:
    """Return the mean of an array that contains no nulls, or null if it is empty.

    The result is independent of element order and is clamped to the array's minimum and maximum.
    """
    mean = try_divide(array_sum(sort_array(values)), size(values))
    return clamp(mean, array_min(values), array_max(values))


def dot(left: Column, right: Column) -> Column:
    """Return the dot product of two arrays of equal length."""
    return array_sum(zip_with(left, right, lambda a, b: a * b))


def squared_distance(left: Column, right: Column) -> Column:
    """Return the squared Euclidean distance between two arrays of equal length."""
    return array_sum(zip_with(left, right, lambda a, b: (a - b) * (a - b)))


def lookup_by_key(key: Column, keys: Column, values: Column) -> Column:
    """Return the element of ``values`` at the index of ``key`` in ``keys``, or null if the key is not found."""
    return get(values, array_position(keys, key).cast("int") - 1)
