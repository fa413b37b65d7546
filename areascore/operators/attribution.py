"""Attribution of year-over-year changes in an area's overall index."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lag, struct, when, zeroifnull

from areascore.functions.scores import min_max_score
from areascore.operators.indices import select_indexable_scores, with_weights
from areascore.operators.scoring import score_with_bounds
from areascore.vocabulary import AREA_KEY, AREA_YEAR_KEY

_AREA_SERIES_KEY = (*AREA_KEY, "gender")


def attribute_change(panel: DataFrame) -> DataFrame:
    """Decompose each year-over-year change in the overall index into three additive components.

    Each indicator present in both years gets a counterfactual score: its current value scaled to the previous year's
    bounds. Using the previous year's weights, ``from_values`` is the change from the previous score to the
    counterfactual, and ``from_bounds`` the change from the counterfactual to the current score. ``from_composition``
    is the residual, due to added or removed indicators. All steps share one shuffle, by area and gender.
    """
    scores = with_weights(
        select_indexable_scores(score_with_bounds(panel), _AREA_SERIES_KEY)
    )
    previous = col("earlier")
    current_score = col("standard_value")
    rescored = min_max_score(
        col("value"), previous["lo"], previous["hi"], col("omvand_skala")
    )
    counterfactual = when(col("value").isNull(), previous["standard_value"]).otherwise(
        rescored
    )
    yearly_indices = (
        scores.withColumn(
            "earlier",
            _previous_year_value(struct("weight", "standard_value", "lo", "hi"), "kpi"),
        )
        .groupBy(*AREA_YEAR_KEY)
        .agg(
            F.sum(col("weight") * current_score).alias("index_value"),
            count(previous).alias("shared"),
            zeroifnull(
                F.sum(
                    previous["weight"] * (counterfactual - previous["standard_value"])
                )
            ).alias("from_values"),
            zeroifnull(
                F.sum(previous["weight"] * (current_score - counterfactual))
            ).alias("from_bounds"),
        )
    )
    changes = yearly_indices.withColumn(
        "index_change", col("index_value") - _previous_year_value(col("index_value"))
    )
    residual = (col("index_change") - col("from_values") - col("from_bounds")).alias(
        "from_composition"
    )
    return changes.dropna(subset="index_change").select(
        *AREA_YEAR_KEY, "index_change", "shared", "from_values", "from_bounds", residual
    )


def _previous_year_value(value: Column, *extra_partition_cols: str) -> Column:
    window = Window.partitionBy(*_AREA_SERIES_KEY, *extra_partition_cols).orderBy(
        "year"
    )
    return when(lag("year").over(window) == col("year") - 1, lag(value).over(window))
