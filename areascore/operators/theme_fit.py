"""Item-rest correlation between each indicator and the rest of its theme.

A theme's indicators should measure the same construct. A negative correlation across municipalities may mean that the
indicator has the wrong direction in the catalog, and a correlation near zero that it belongs to another theme.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    covar_pop,
    dense_rank,
    least,
    lit,
    stddev_pop,
    try_divide,
    when,
    zeroifnull,
)

from areascore.functions.areas import has_level
from areascore.functions.numbers import clamp
from areascore.operators.indices import select_indexable_scores
from areascore.vocabulary import AREA_YEAR_KEY, MUNICIPALITY, SLICE_KEY, THEME_KEY


def compute_theme_fit(
    scores: DataFrame, min_areas: int = 3, min_range: float = 1e-6
) -> DataFrame:
    """Correlate each slice's municipal scores with the leave-one-out theme index of the same areas.

    ``areas`` counts the municipalities with a non-null leave-one-out index. ``correlation`` is null if there are fewer
    than ``min_areas``, or if the range of either variable is below ``min_range``.
    """
    score = when(col("rest").isNotNull(), col("standard_value"))
    rest_index = col("rest")
    pearson = try_divide(
        covar_pop(score, rest_index), stddev_pop(score) * stddev_pop(rest_index)
    )
    both_vary = (
        least(F.max(score) - F.min(score), F.max(rest_index) - F.min(rest_index))
        >= min_range
    )
    correlation = when(
        (count(rest_index) >= min_areas) & both_vary,
        clamp(pearson, lit(-1.0), lit(1.0)),
    )
    return (
        with_leave_one_out_index(
            select_indexable_scores(scores.filter(has_level(MUNICIPALITY)))
        )
        .groupBy(*SLICE_KEY, *THEME_KEY)
        .agg(count(rest_index).alias("areas"), correlation.alias("correlation"))
    )


def with_leave_one_out_index(scores: DataFrame) -> DataFrame:
    """Add ``rest``, the area's theme index excluding the current row, or null if the theme has no other scores.

    Expects the output of ``select_indexable_scores``. To avoid recomputing the theme per indicator, the row's aspect
    mean is subtracted from the theme's sum and replaced by the mean of that aspect's other indicators, if any.
    """
    ordered_window = Window.partitionBy(*AREA_YEAR_KEY, *THEME_KEY).orderBy("aspekt")
    aspect_window = ordered_window.rangeBetween(Window.currentRow, Window.currentRow)
    theme_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    score = col("standard_value")
    aspect_sum = col("_total")
    aspect_size = col("_size")
    sibling_mean = try_divide(aspect_sum - score, aspect_size - 1)
    sum_of_means = (
        F.sum(score / aspect_size).over(theme_window)
        - aspect_sum / aspect_size
        + zeroifnull(sibling_mean)
    )
    aspect_count = F.max("_aspect_no").over(theme_window) - sibling_mean.isNull().cast(
        "int"
    )
    temp_cols = {
        "_total": F.sum(score).over(aspect_window),
        "_size": count("*").over(aspect_window),
        "_aspect_no": dense_rank().over(ordered_window),
    }
    return (
        scores.withColumns(temp_cols)
        .withColumn("rest", try_divide(sum_of_means, aspect_count))
        .drop(*temp_cols)
    )
