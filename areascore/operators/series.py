"""Per-area time series operations. A series has one point per year, so it fits in an array at any data volume."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_max,
    array_position,
    array_prepend,
    arrays_zip,
    bit_or,
    call_function,
    col,
    collect_set,
    element_at,
    explode,
    getbit,
    inline,
    least,
    lit,
    pmod,
    reverse,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
)

from areascore.distributed.joins import null_safe_join
from areascore.distributed.summaries import broadcast_if_small
from areascore.functions.arrays import array_mean, dot
from areascore.vocabulary import CELL_KEY, DEFAULT_RULES, SERIES_KEY, SLICE_KEY, Rules

_BITMASK_WIDTH = 64


def collect_yearly_series(cells: DataFrame) -> DataFrame:
    """Collect each series' year-value pairs into ``points``, oldest first, deduplicating before the shuffle."""
    return cells.groupBy("municipality_id", "kpi", "gender").agg(
        sort_array(collect_set(struct("year", "value"))).alias("points")
    )


def deduplicate_cells(cells: DataFrame) -> DataFrame:
    """Return one row per cell, with a ``has_value`` flag.

    Each series' years are packed into a bitmask, which shuffles about a tenth as many rows as
    ``distinct``.
    """
    year_bit = call_function(
        "shiftleft", lit(1).cast("bigint"), pmod("year", lit(_BITMASK_WIDTH))
    )
    bitmasks = cells.groupBy(
        *SERIES_KEY,
        (col("year") - pmod("year", lit(_BITMASK_WIDTH))).alias("first_year"),
    ).agg(
        bit_or(year_bit).alias("sent"),
        bit_or(when(col("value").isNotNull(), year_bit).otherwise(0)).alias("valued"),
    )
    return (
        bitmasks.withColumn("bit", explode(sequence(lit(0), lit(_BITMASK_WIDTH - 1))))
        .filter(getbit("sent", "bit") == 1)
        .withColumn("year", col("first_year") + col("bit"))
        .select(*CELL_KEY, (getbit("valued", "bit") == 1).alias("has_value"))
    )


def find_series_gaps(observations: DataFrame) -> DataFrame:
    """Find consecutive publication years missing from a series, classified as ``leading``, ``inner`` or ``trailing``.

    The publication years of an indicator and gender are those in which any area has a value.
    """
    sorted_years = sort_array(collect_set("year"))
    calendars = (
        observations.select(*SLICE_KEY)
        .distinct()
        .groupBy("kpi", "gender")
        .agg(sorted_years.alias("calendar"))
    )
    series = observations.groupBy("municipality_id", "kpi", "gender").agg(
        sorted_years.alias("years")
    )
    incomplete_series = null_safe_join(
        series, broadcast_if_small(calendars), ["kpi", "gender"]
    ).filter(size("years") < size("calendar"))

    # Gaps lie between successive observed calendar positions. Sentinels at both ends catch leading and trailing gaps.
    end_sentinel = size("calendar") + 1
    bounds = arrays_zip(
        array_prepend("held", 0).alias("after"),
        array_append("held", end_sentinel).alias("before"),
    )
    intervals = incomplete_series.withColumn(
        "held",
        transform("years", lambda year: array_position("calendar", year).cast("int")),
    ).select(*SERIES_KEY, "calendar", inline(bounds))
    prev_pos = col("after")
    next_pos = col("before")
    return intervals.filter(next_pos - prev_pos > 1).select(
        *SERIES_KEY,
        element_at("calendar", prev_pos + 1).alias("first_year"),
        element_at("calendar", next_pos - 1).alias("last_year"),
        (next_pos - prev_pos - 1).cast("bigint").alias("missed"),
        when(prev_pos == 0, "leading")
        .when(next_pos == end_sentinel, "trailing")
        .otherwise("inner")
        .alias("kind"),
    )


def forward_fill(
    cells: DataFrame, max_age: int = 3, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Forward-fill each value for up to ``max_age`` years, stopping at the next value or the end of the period."""
    series = collect_yearly_series(cells.filter(col("value").isNotNull()))
    next_years = F.slice("points.year", 2, size("points"))
    points_with_next_year = arrays_zip(
        col("points").alias("point"), next_years.alias("next_year")
    )
    intervals = series.select(*SERIES_KEY, inline(points_with_next_year))
    source_year = col("point.year")
    last_year = least(source_year + max_age, col("next_year") - 1, lit(rules.last_year))
    return (
        intervals.filter(source_year <= rules.last_year)
        .withColumn("year", explode(sequence(source_year, last_year)))
        .select(*CELL_KEY, "point.value", source_year.alias("source_year"))
    )


def forecast_linear_trend(
    cells: DataFrame, max_points: int = 6, min_points: int = 3
) -> DataFrame:
    """Fit a least-squares line to each series' latest values and forecast one year past the last observation."""
    series = collect_yearly_series(cells.filter(col("value").isNotNull())).filter(
        size("points") >= min_points
    )
    recent = series.select(
        *SERIES_KEY, F.slice(reverse("points"), 1, max_points).alias("recent")
    ).withColumns(
        {
            "mean_year": array_mean(col("recent.year")),
            "mean_value": array_mean(col("recent.value")),
        }
    )

    def demean(field: str) -> Column:
        return transform(f"recent.{field}", lambda x: x - col(f"mean_{field}"))

    slope = try_divide(
        dot(demean("year"), demean("value")), dot(demean("year"), demean("year"))
    )
    fitted = recent.withColumns(
        {
            "points": size("recent"),
            "last_year": array_max("recent.year"),
            "slope": slope,
        }
    )
    forecast = col("mean_value") + col("slope") * (
        col("last_year") + 1 - col("mean_year")
    )
    return fitted.select(
        *SERIES_KEY, "points", "last_year", "slope", forecast.alias("forecast")
    )
