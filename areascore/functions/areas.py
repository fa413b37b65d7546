"""Column expressions that derive the geographic hierarchy from area codes and names."""

from __future__ import annotations

import operator
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import call_function, col, lit, when

from areascore.vocabulary import DEFAULT_RULES, NATION_ID, Rules


def is_area_number(code: Column) -> Column:
    """Check whether a code is all ASCII digits and fits in a bigint. Comparison group codes fail this check."""
    return code.rlike(r"\A[0-9]+\z") & (
        code.isNull() | code.try_cast("bigint").isNotNull()
    )


def parse_area_number(code: Column) -> Column:
    """Parse an area code as a bigint, or return null if it is not a valid area number."""
    return when(is_area_number(code), code.try_cast("bigint"))


def county_number(area_number: Column, rules: Rules = DEFAULT_RULES) -> Column:
    """Extract the county number from a municipality number."""
    return call_function("div", area_number, lit(rules.county_divisor))


def is_county_name(name: Column, rules: Rules = DEFAULT_RULES) -> Column:
    """Check whether an area name contains one of the county markers."""
    return reduce(
        operator.or_,
        (name.contains(marker) for marker in rules.county_markers),
        lit(False),
    )


def region_group(
    area_number: Column, name: Column, rules: Rules = DEFAULT_RULES
) -> Column:
    """Return an area's county group: its own number if it has a county name, otherwise its derived county number."""
    return when(is_county_name(name, rules), area_number).otherwise(
        county_number(area_number, rules)
    )


def is_nation() -> Column:
    """Check whether a row is the national-level record. Requires a numeric ``municipality_id``."""
    return col("municipality_id") == NATION_ID


def has_level(level: str) -> Column:
    """Check whether a row has the given area level."""
    return col("municipality_type") == level
