"""Exact statistics on the distribution of an indicator's values across areas. Inputs must be finite observations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    greatest,
    inline,
    least,
    lit,
    stddev_pop,
    stddev_samp,
    try_divide,
    var_pop,
    when,
)

from areascore.distributed.ordering import add_row_number
from areascore.distributed.quantiles import exact_quantiles
from areascore.distributed.scratch import materialize
from areascore.distributed.summaries import broadcast_if_small, materialize_summary
from areascore.functions.areas import county_number
from areascore.functions.arrays import array_mean
from areascore.functions.numbers import bounded_mean, clamp, comparable
from areascore.operators.gap_fill import collect_county_blocks
from areascore.operators.scoring import compute_value_bounds
from areascore.operators.selection import deduplicate_by_group, assign_group_ids
from areascore.vocabulary import DEFAULT_RULES, SCORE_GROUP_KEY, SLICE_KEY, Rules

_MATERIALIZE_SHARE_THRESHOLD = 0.25


def compute_regional_disparity(
    values: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute each slice's standard deviation, Gini coefficient and between-county share of variance.

    ``values`` must be municipality observations with numeric area codes. The Gini coefficient is computed from
    ranks rather than pairwise differences.
    """
    groups, keyed = assign_group_ids(values, SLICE_KEY)
    county_code = county_number(col("municipality_id"), rules).alias("region_group")
    cells = (
        collect_county_blocks(
            keyed.select("group_id", county_code, "municipality_id", "value"),
            ["group_id"],
        )
        .withColumn("county_mean", array_mean(col("members.value")))
        .select("group_id", "county_mean", inline("members"))
    )

    value = col("value")
    n = count("*")
    zero = lit(0.0)
    one = lit(1.0)
    abs_diff_sum = F.sum((2 * col("position") - col("group_size") - 1) * value)
    gini = clamp(try_divide(abs_diff_sum / n, F.sum(value)), zero, one)
    between_share = clamp(try_divide(var_pop("county_mean"), var_pop(value)), zero, one)
    statistics = {
        "n": n,
        "mean": bounded_mean(value),
        "spread": stddev_pop(value),
        "gini": when((F.min(value) >= 0) & (F.max(value) > 0), gini),
        "between_share": when(F.min(value) < F.max(value), between_share),
    }
    return (
        add_row_number(cells, ["group_id"], ["value", "municipality_id"])
        .groupBy("group_id")
        .agg(*(statistic.alias(name) for name, statistic in statistics.items()))
        .join(groups, "group_id")
        .select(*SLICE_KEY, *statistics)
    )


def value_outliers(values: DataFrame, iqr_multiplier: float = 3.0) -> DataFrame:
    """Find values more than ``iqr_multiplier`` interquartile ranges beyond their group's exact quartiles.

    ``sets_bound`` flags outliers that would become the lower or upper bound of the 0-100 scale.
    """
    groups, cells = deduplicate_by_group(values, SCORE_GROUP_KEY)
    materialized = materialize(cells)
    value = col("value")
    q1 = col("q1")
    q3 = col("q3")
    quartiles = exact_quantiles(
        materialized, ["group_id"], "value", {"q1": 0.25, "q3": 0.75}
    ).filter(q1 < q3)
    group_stats = quartiles.join(
        compute_value_bounds(materialized, ["group_id"]), "group_id"
    ).join(groups, "group_id")
    return (
        materialized.join(broadcast_if_small(group_stats), "group_id")
        .withColumn("excess", try_divide(greatest(q1 - value, value - q3), q3 - q1))
        .filter(comparable(col("excess")) > iqr_multiplier)
        .withColumn("sets_bound", value.isin(col("lo"), col("hi")))
        .select(
            *SCORE_GROUP_KEY,
            "municipality_id",
            "value",
            "q1",
            "q3",
            "excess",
            "sets_bound",
        )
    )


def compute_trimmed_bounds(values: DataFrame, num_stddevs: float = 3.0) -> DataFrame:
    """Compute each group's bounds after iterative sigma clipping at ``num_stddevs`` standard deviations from the mean.

    A group's remaining values always form an interval, so only the intervals are updated. Each iteration is one
    aggregation over the groups that have not converged. Once those hold a small fraction of the materialized rows,
    they are materialized separately, so that a few slow-converging groups do not cause repeated scans of the rest.
    """
    groups, cells = deduplicate_by_group(values, SCORE_GROUP_KEY)
    materialized = materialize(cells.select("group_id", "value"))
    value = col("value")
    max_deviation = num_stddevs * stddev_samp(value)
    aggregates = [
        count("*").alias("kept"),
        F.min(value).alias("lo"),
        F.max(value).alias("hi"),
        greatest(F.min(value), bounded_mean(value) - max_deviation).alias("floor"),
        least(F.max(value), bounded_mean(value) + max_deviation).alias("ceiling"),
    ]
    has_outliers = (col("lo") < col("floor")) | (col("hi") > col("ceiling"))

    initial_stats = materialized.groupBy("group_id").agg(*aggregates)
    state = materialize_summary(
        initial_stats.withColumns({"size": col("kept"), "rounds": lit(0)})
    )
    materialized_count = materialized.count()
    while active_row_count := state.filter(has_outliers).agg(F.sum("kept")).first()[0]:
        limits = broadcast_if_small(
            state.filter(has_outliers).withColumn("rounds", col("rounds") + 1)
        )
        if active_row_count <= _MATERIALIZE_SHARE_THRESHOLD * materialized_count:
            materialized = materialize(
                materialized.join(limits, "group_id", "left_semi")
            )
            materialized_count = active_row_count
        with_limits = materialized.join(limits, "group_id")
        inliers = with_limits.filter(value.between(col("floor"), col("ceiling")))
        trimmed_stats = inliers.groupBy("group_id", "size", "rounds").agg(*aggregates)
        state = materialize_summary(
            state.filter(~has_outliers).unionByName(trimmed_stats)
        )
    removed_count = (col("size") - col("kept")).alias("removed")
    return state.join(groups, "group_id").select(
        *SCORE_GROUP_KEY, "lo", "hi", "kept", removed_count, "rounds"
    )
