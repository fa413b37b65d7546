"""Data coverage per indicator: the available years and genders, or the reason it has no data."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    inline,
    lit,
    size,
    sort_array,
    struct,
    when,
)

from areascore.distributed.joins import semi_join
from areascore.distributed.summaries import (
    broadcast_if_small,
    collect_bounded,
    materialize_summary,
)
from areascore.functions.areas import is_area_number
from areascore.functions.numbers import finite_or_null
from areascore.operators.catalog import get_catalog_ids, get_indicator_metadata
from areascore.operators.selection import is_in_period_and_level, filter_in_scope
from areascore.operators.series import deduplicate_cells
from areascore.vocabulary import DEFAULT_RULES, MEN, SLICE_KEY, WOMEN, Rules

COVERAGE_COLUMNS = ("lagar", "maxar", "kon_ford")


def count_rows_per_slice(cells: DataFrame) -> DataFrame:
    """Count the rows and non-null values in each slice, including any duplicates in the input."""
    return cells.groupBy(*SLICE_KEY).agg(
        count("*").alias("row_count"), count("value").alias("value_count")
    )


def count_distinct_cells(cells: DataFrame) -> DataFrame:
    """Count the cells and non-null values in each slice after deduplication."""
    counts = count("*").alias("row_count"), count_if("has_value").alias("value_count")
    return deduplicate_cells(cells).groupBy(*SLICE_KEY).agg(*counts)


def compute_indicator_coverage(
    slice_counts: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Aggregate the slice counts for each indicator that has at least one value.

    ``maxar`` is the latest year with data. ``lagar``, the baseline, is the earliest of the last ``lookback_years``
    years with data. ``kon_ford`` is 1 if the indicator has rows for both women and men, even if their values are null.
    """
    totals = [F.sum(name).alias(name) for name in ("row_count", "value_count")]
    data_years = size(_years_with_data()).cast("bigint").alias("data_years")
    return (
        slice_counts.groupBy("kpi")
        .agg(*_coverage_aggregates(rules), data_years, *totals)
        .filter(col("value_count") > 0)
    )


def build_slice_metadata(
    observations: DataFrame, catalog: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the catalogued slices that have a value, each with its indicator's coverage and catalog columns.

    This scans the observations once without shuffling them, and lets later steps prune the slices they do not need.
    """
    non_empty_slices = collect_list(
        when(col("value_count") > 0, struct("gender", "year"))
    ).alias("slices")
    coverage = (
        count_rows_per_slice(filter_in_scope(observations, rules))
        .groupBy("kpi")
        .agg(*_coverage_aggregates(rules), non_empty_slices)
    )
    return (
        coverage.join(get_indicator_metadata(catalog), "kpi")
        .select("*", inline("slices"))
        .drop("slices")
    )


def with_coverage(cells: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Add the indicator's coverage columns to each distinct cell, dropping indicators that have no values."""
    coverage = compute_indicator_coverage(count_rows_per_slice(cells), rules).select(
        "kpi", *COVERAGE_COLUMNS
    )
    annotated = cells.distinct().join(broadcast_if_small(coverage), "kpi")
    return annotated.select(
        "municipality",
        "municipality_id",
        *SLICE_KEY,
        "municipality_type",
        "value",
        *COVERAGE_COLUMNS,
    )


def with_full_coverage(panel: DataFrame) -> DataFrame:
    """Propagate each indicator's coverage to all its panel rows, including the added national rows, where it is null."""
    coverage = panel.groupBy("kpi").agg(
        *(F.max(name).alias(name) for name in COVERAGE_COLUMNS)
    )
    return panel.drop(*COVERAGE_COLUMNS).join(broadcast_if_small(coverage), "kpi")


def empty_indicators(
    observations: DataFrame, catalog: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Find catalogued indicators with no usable value, and the reason: ``no_rows``, ``out_of_scope`` or ``only_nulls``."""
    is_in_scope = is_in_period_and_level(rules) & is_area_number(col("municipality_id"))
    counts = (
        semi_join(observations, get_catalog_ids(catalog))
        .groupBy("kpi")
        .agg(
            count("*").alias("raw_rows"),
            F.max(when(is_in_scope, finite_or_null(col("value")).isNotNull())).alias(
                "has_value"
            ),
        )
    )
    reason = (
        when(col("raw_rows").isNull(), "no_rows")
        .when(col("has_value").isNull(), "out_of_scope")
        .when(~col("has_value"), "only_nulls")
    )
    indicator_counts = get_indicator_metadata(catalog).join(counts, "kpi", "left")
    classified = indicator_counts.select(
        "kpi", "kpi_text", reason.alias("reason"), "raw_rows"
    )
    empty_indicators = materialize_summary(
        classified.dropna(subset="reason").fillna({"raw_rows": 0})
    )
    return empty_indicators.withColumn(
        "empty_total",
        lit(len(collect_bounded(empty_indicators, "indicators"))).cast("bigint"),
    )


def compute_completeness(cells: DataFrame, catalog: DataFrame) -> DataFrame:
    """Count the catalogued indicators, those with a value, and those with a complete row (non-null value and gender)."""
    non_null_counts = count_distinct_cells(cells.filter(col("value").isNotNull()))
    complete_counts = non_null_counts.groupBy("kpi").agg(
        F.sum(when(col("gender").isNotNull(), col("row_count"))).alias("rows")
    )
    counts = get_catalog_ids(catalog).join(
        complete_counts.withColumn("has_data", lit(True)), "kpi", "left"
    )
    return counts.agg(
        count("*").alias("catalogued"),
        count("has_data").alias("with_data"),
        count("rows").alias("with_complete_row"),
        coalesce(F.sum("rows"), lit(0)).alias("complete_rows"),
    )


def _years_with_data() -> Column:
    return sort_array(collect_set(when(col("value_count") > 0, col("year"))), asc=False)


def _coverage_aggregates(rules: Rules) -> list[Column]:
    gender = col("gender")
    split_genders = collect_set(
        when(gender.contains(WOMEN) | gender.contains(MEN), gender)
    )
    return [
        array_min(F.slice(_years_with_data(), 1, rules.lookback_years)).alias("lagar"),
        array_max(_years_with_data()).alias("maxar"),
        (size(split_genders) == 2).cast("int").alias("kon_ford"),
    ]
