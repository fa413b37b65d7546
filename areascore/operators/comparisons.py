"""Comparisons of an area's values over time, between genders, and against county and national values."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    col,
    count_if,
    get,
    rank,
    size,
    when,
)

from areascore.distributed.joins import null_safe_join
from areascore.distributed.summaries import broadcast_if_small
from areascore.functions.areas import county_number, has_level, is_nation
from areascore.functions.arrays import array_mean
from areascore.functions.numbers import comparable
from areascore.functions.scores import is_valid_flag, label_difference
from areascore.operators.coverage import with_full_coverage
from areascore.operators.gap_fill import collect_county_blocks
from areascore.vocabulary import (
    CELL_KEY,
    COUNTY,
    DEFAULT_RULES,
    LOWER_IS_BETTER,
    MEN,
    MUNICIPALITY,
    SERIES_KEY,
    SLICE_KEY,
    WOMEN,
    Rules,
)


def is_baseline_or_latest_year() -> Column:
    """Check whether a row or slice is in its indicator's baseline or latest year, provided the two years differ."""
    return col("year").isin(col("lagar"), col("maxar")) & (col("lagar") != col("maxar"))


def is_split_by_gender() -> Column:
    """Check whether a row or slice is for women or men and its indicator is published for both."""
    return (col("kon_ford") == 1) & col("gender").isin(WOMEN, MEN)


def baseline_change(scores: DataFrame) -> DataFrame:
    """Compute the change in each area's value and score from the indicator's baseline year to its latest year.

    The score can fall even when the value improves, since each year has its own bounds.
    """

    def change_from_baseline(col_name: str) -> Column:
        return _value_where(col_name, col("year") == col("maxar")) - _value_where(
            col_name, col("year") == col("lagar")
        )

    changes = (
        with_full_coverage(scores)
        .filter(is_baseline_or_latest_year())
        .groupBy(*SERIES_KEY, "lagar", "maxar", "omvand_skala")
        .agg(
            change_from_baseline("value").alias("value_change"),
            change_from_baseline("standard_value").alias("score_change"),
        )
    )
    trend = label_difference(
        col("value_change"),
        col("omvand_skala"),
        good="better",
        bad="worse",
        level="same",
    )
    return (
        changes.dropna(subset="value_change")
        .withColumn("trend", trend)
        .drop("omvand_skala")
    )


def gender_gap(panel: DataFrame) -> DataFrame:
    """Compute the gender gap (women minus men) per indicator, area and year, and label which gender it favours."""
    group_key = ["kpi", "year", "municipality_id"]
    pivoted = (
        with_full_coverage(panel)
        .filter(is_split_by_gender())
        .groupBy(*group_key, "omvand_skala")
        .agg(
            _value_where("value", col("gender") == WOMEN).alias("women"),
            _value_where("value", col("gender") == MEN).alias("men"),
        )
    )
    gaps = pivoted.withColumn("gap", col("women") - col("men")).dropna(subset="gap")
    favours = label_difference(
        col("gap"), col("omvand_skala"), good="women", bad="men", level="neither"
    )
    return gaps.withColumn("favours", favours).drop("omvand_skala")


def county_benchmark(panel: DataFrame) -> DataFrame:
    """Return each municipality's value with the county and national values and its rank within the county."""
    non_null = panel.filter(col("value").isNotNull())
    national = non_null.filter(is_nation()).select(
        *SLICE_KEY, col("value").alias("national_value")
    )

    # County rows are partitioned by their own code, regardless of name, and sort after their municipalities.
    is_county = has_level(COUNTY)
    rounded = comparable(col("value"))
    keyed = non_null.withColumns(
        {
            "region_group": when(is_county, col("municipality_id")).otherwise(
                col("region_group")
            ),
            "is_county": is_county,
            "best_first": when(
                col("omvand_skala") == LOWER_IS_BETTER, rounded
            ).otherwise(-rounded),
        }
    )
    rank_window = Window.partitionBy("region_group", *SLICE_KEY).orderBy(
        "is_county", "best_first"
    )
    county_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    ranked = keyed.withColumns(
        {
            "county_value": _value_where("value", col("is_county")).over(county_window),
            "county_size": count_if(~col("is_county")).over(county_window),
            "county_place": when(
                is_valid_flag(col("omvand_skala")), rank().over(rank_window)
            ).cast("bigint"),
        }
    )
    return null_safe_join(
        ranked.filter(has_level(MUNICIPALITY)),
        broadcast_if_small(national),
        SLICE_KEY,
        "left",
    ).select(
        *CELL_KEY,
        "region_group",
        "value",
        "county_value",
        "national_value",
        "county_size",
        "county_place",
    )


def find_inconsistent_counties(
    values: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Find county values outside the range of their municipalities' values, where at least two of those exist.

    ``values`` must be finite observations with numeric area codes. County membership is derived from the codes only.
    """
    area_code = col("municipality_id")
    county_code = when(has_level(COUNTY), area_code).otherwise(
        county_number(area_code, rules)
    )
    blocks = collect_county_blocks(
        values.select(
            *CELL_KEY, "municipality_type", "value", county_code.alias("region_group")
        )
    )

    def values_for_level(level: str) -> Column:
        return F.filter("members", lambda member: member["municipality_type"] == level)[
            "value"
        ]

    counties = blocks.select(
        *SLICE_KEY,
        col("region_group").alias("municipality_id"),
        get(values_for_level(COUNTY), 0).alias("value"),
        values_for_level(MUNICIPALITY).alias("values"),
    ).select(
        *CELL_KEY,
        "value",
        size("values").cast("bigint").alias("members"),
        array_min("values").alias("member_min"),
        array_max("values").alias("member_max"),
        array_mean(col("values")).alias("member_mean"),
    )
    is_out_of_range = ~col("value").between(col("member_min"), col("member_max"))
    return counties.filter(~is_nation() & (col("members") >= 2) & is_out_of_range)


def _value_where(col_name: str, condition: Column) -> Column:
    """Return an aggregate that selects ``col_name`` from the group's single row matching ``condition``."""
    return F.max(when(condition, col(col_name)))
