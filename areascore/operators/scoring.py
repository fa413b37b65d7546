"""Min-max normalize values to scores from 0 to 100, where higher is always better.

A group contains every area of a level, so its bounds are aggregated and joined back rather than computed over a
window. The panel itself is not shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from areascore.distributed.joins import null_safe_join
from areascore.distributed.summaries import broadcast_if_small
from areascore.functions.scores import min_max_score
from areascore.operators.coverage import with_full_coverage
from areascore.vocabulary import CELL_KEY, SCORE_GROUP_KEY, TOTAL


def compute_value_bounds(
    df: DataFrame, group_key: Sequence[str] = SCORE_GROUP_KEY
) -> DataFrame:
    """Return each group's minimum and maximum value as ``lo`` and ``hi``."""
    return df.groupBy(*group_key).agg(
        F.min("value").alias("lo"), F.max("value").alias("hi")
    )


def score(
    panel: DataFrame,
    group_key: Sequence[str] = SCORE_GROUP_KEY,
    bounds: DataFrame | None = None,
) -> DataFrame:
    """Add ``standard_value``, the row's min-max score within its group. The nation is scored with the counties.

    Pass the result of ``compute_value_bounds`` as ``bounds``, if already available, to avoid a scan.
    """
    return score_with_bounds(panel, group_key, bounds).drop("lo", "hi")


def score_with_bounds(
    panel: DataFrame,
    group_key: Sequence[str] = SCORE_GROUP_KEY,
    bounds: DataFrame | None = None,
) -> DataFrame:
    """Like ``score``, but also return the ``lo`` and ``hi`` bounds used for each row."""
    with_bounds = null_safe_join(
        panel,
        broadcast_if_small(bounds or compute_value_bounds(panel, group_key)),
        group_key,
    )
    return with_bounds.withColumn("standard_value", _score_from_bounds())


def compute_anchored_scores(panel: DataFrame) -> DataFrame:
    """Score all years and genders against the bounds of the latest year's total, so that they are comparable.

    Scores are not clipped: a value outside those bounds scores below 0 or above 100.
    """
    group_key = ["kpi", "municipality_type"]
    with_anchor_year = with_full_coverage(panel).withColumnRenamed(
        "maxar", "anchor_year"
    )
    anchors = with_anchor_year.filter(
        (col("gender") == TOTAL) & (col("year") == col("anchor_year"))
    )
    with_bounds = null_safe_join(
        with_anchor_year,
        broadcast_if_small(compute_value_bounds(anchors, group_key)),
        group_key,
        "left",
    )
    anchored_score = when(
        col("value").isNotNull() & col("lo").isNotNull(), _score_from_bounds()
    )
    return with_bounds.select(
        *CELL_KEY,
        "municipality_type",
        "value",
        "anchor_year",
        "lo",
        "hi",
        anchored_score.alias("anchored_score"),
    )


def _score_from_bounds() -> Column:
    return min_max_score(col("value"), col("lo"), col("hi"), col("omvand_skala"))
