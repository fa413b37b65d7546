"""Approximate statistics from fixed-size mergeable sketches, without sorting. Input values must be finite."""

from __future__ import annotations

import operator
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    element_at,
    lit,
    percentile_approx,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    when,
)

from areascore.distributed.scratch import materialize
from areascore.distributed.summaries import broadcast_if_small
from areascore.functions.scores import is_valid_flag
from areascore.operators.catalog import get_indicator_metadata
from areascore.operators.selection import deduplicate_by_group
from areascore.operators.series import deduplicate_cells
from areascore.vocabulary import CELL_KEY, LOWER_IS_BETTER, SCORE_GROUP_KEY

_PERCENTILES = (5, 25, 50, 75, 95)
# The rank error of an approximate quantile is at most 1 / _PERCENTILE_ACCURACY of the group size.
_PERCENTILE_ACCURACY = 1000
# Distinct counts are exact up to 2 ** _THETA_LG_NOM_ENTRIES, with a standard error of 0.8% above that.
_THETA_LG_NOM_ENTRIES = 14
# Percentile scores use 2 ** _BINARY_SEARCH_STEPS - 1 cut points; this discretization adds at most 0.4 points of error.
_BINARY_SEARCH_STEPS = 7


def estimate_value_quantiles(observations: DataFrame) -> DataFrame:
    """Compute the exact count, min and max, and approximate percentiles ``p05`` to ``p95``, per indicator and level."""
    group_cols = ["kpi", "municipality_type"]
    quantiles = percentile_approx(
        "value", [percent / 100 for percent in _PERCENTILES], _PERCENTILE_ACCURACY
    )
    return (
        observations.select(*CELL_KEY, "municipality_type", "value")
        .distinct()
        .groupBy(*group_cols)
        .agg(
            count("*").alias("n"),
            F.min("value").alias("minimum"),
            *(
                quantiles[i].alias(f"p{percent:02d}")
                for i, percent in enumerate(_PERCENTILES)
            ),
            F.max("value").alias("maximum"),
        )
    )


def estimate_area_counts(observations: DataFrame) -> DataFrame:
    """Estimate the number of reporting areas per indicator and year, per indicator, per year and overall.

    Sketches are built once, at the finest grain, and merged for the coarser groupings. Theta sketches are
    used because their estimate does not depend on row order.
    """
    sketches = (
        deduplicate_cells(observations)
        .groupBy("kpi", "year")
        .agg(
            count("*").alias("values"),
            theta_sketch_agg("municipality_id", _THETA_LG_NOM_ENTRIES).alias("sketch"),
        )
    )
    area_count = theta_sketch_estimate(theta_union_agg("sketch", _THETA_LG_NOM_ENTRIES))
    return sketches.cube("kpi", "year").agg(
        F.sum("values").alias("value_count"), area_count.alias("areas")
    )


def estimate_percentile_scores(cells: DataFrame, catalog: DataFrame) -> DataFrame:
    """Estimate each value's percentile rank in its group to within one point. Higher is better; ties count half.

    Unlike the min-max score, this is robust to outliers. Indicators without a direction are excluded.
    """
    directions = (
        get_indicator_metadata(catalog)
        .filter(is_valid_flag(col("omvand_skala")))
        .select("kpi", "omvand_skala")
    )
    with_direction = cells.filter(col("value").isNotNull()).join(
        broadcast_if_small(directions), "kpi"
    )
    groups, deduplicated = deduplicate_by_group(
        with_direction, [*SCORE_GROUP_KEY, "omvand_skala"]
    )
    materialized = materialize(deduplicated)

    num_cuts = 2**_BINARY_SEARCH_STEPS - 1
    midpoints = [(i + 0.5) / num_cuts for i in range(num_cuts)]
    cuts = materialized.groupBy("group_id").agg(
        percentile_approx("value", midpoints, _PERCENTILE_ACCURACY).alias("cuts")
    )
    df = materialized.join(
        broadcast_if_small(cuts.join(groups, "group_id")), "group_id"
    )
    df = _count_preceding_cuts(
        _count_preceding_cuts(df, "below", operator.lt), "not_above", operator.le
    )
    percentile = 100 * (col("below") + col("not_above")) / (2 * num_cuts)
    score = when(col("omvand_skala") == LOWER_IS_BETTER, 100 - percentile).otherwise(
        percentile
    )
    return df.select(
        *CELL_KEY, "municipality_type", "value", score.alias("percentile_score")
    )


def _count_preceding_cuts(
    df: DataFrame, output_col: str, precedes: Callable[[Column, Column], Column]
) -> DataFrame:
    """Binary-search each row's sorted ``cuts`` and store the number that precede its value in ``output_col``."""
    df = df.withColumn(output_col, lit(0))
    for power in reversed(range(_BINARY_SEARCH_STEPS)):
        probe_pos = col(output_col) + 2**power
        df = df.withColumn(
            output_col,
            when(
                precedes(element_at("cuts", probe_pos), col("value")), probe_pos
            ).otherwise(col(output_col)),
        )
    return df
