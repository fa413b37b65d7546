"""Gap-filling diagnostics: imputation counts, backtest error, and the effect of the fill policy on scores."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    explode,
    inline,
    lit,
    monotonically_increasing_id,
    size,
    sqrt,
    try_divide,
    zeroifnull,
)

from areascore.distributed.joins import null_safe_join, outer_join_by_key
from areascore.distributed.scratch import materialize
from areascore.distributed.shuffles import spread
from areascore.distributed.summaries import broadcast_if_small
from areascore.functions.areas import has_level, is_nation
from areascore.functions.arrays import array_mean
from areascore.operators.gap_fill import collect_county_blocks, with_region_group
from areascore.vocabulary import (
    AREA_KEY,
    DEFAULT_RULES,
    MUNICIPALITY,
    SCORE_GROUP_KEY,
    SLICE_KEY,
    Rules,
)


def audit_gap_fill(
    filled: DataFrame, areas: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Count the areas per slice and level that were observed, filled, dropped for lack of donors, or never reported.

    ``filled`` is the output of ``fill_reported_gaps``. Absent cells are counted by subtraction, which avoids building
    the dense grid.
    """
    areas = materialize(areas.select(*AREA_KEY))
    group_key = [*SLICE_KEY, "municipality_type"]
    has_value = col("value").isNotNull()
    counts = (
        filled.drop("municipality_type")
        .join(areas, "municipality_id")
        .groupBy(*group_key)
        .agg(
            count_if("observed").alias("observed"),
            count_if(has_value & ~col("observed")).alias("filled"),
            count_if(col("reported") & ~has_value).alias("dropped"),
        )
    )
    # Every slice has exactly one national cell.
    levels = filled.filter(is_nation()).select(
        *SLICE_KEY, explode(lit(list(rules.levels))).alias("municipality_type")
    )
    expected = levels.join(
        areas.groupBy("municipality_type").agg(count("*").alias("areas")),
        "municipality_type",
    )
    non_null_count = col("observed") + col("filled")
    return (
        null_safe_join(expected, counts, group_key, "left")
        .fillna(0, ["observed", "filled", "dropped"])
        .withColumn("absent", col("areas") - non_null_count - col("dropped"))
        .withColumn("filled_share", try_divide("filled", non_null_count))
        .select(*group_key, "observed", "filled", "dropped", "absent", "filled_share")
    )


def backtest_gap_fill(cells: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Compute per indicator the leave-one-out error of imputing municipal values with the county group's mean."""
    observed = with_region_group(cells.filter(col("value").isNotNull()), rules).drop(
        "municipality"
    )
    members = (
        collect_county_blocks(observed)
        .select(
            "kpi",
            "members",
            array_mean(col("members.value")).alias("mean"),
            size("members").alias("size"),
        )
        .select("kpi", "mean", "size", inline("members"))
    )
    # The leave-one-out error equals the deviation from the full group mean times size / (size - 1).
    error = F.abs(col("value") - col("mean")) * try_divide("size", col("size") - 1)
    return (
        members.filter(has_level(MUNICIPALITY))
        .groupBy("kpi")
        .agg(
            count(error).alias("tested"),
            count_if(error.isNull()).alias("untestable"),
            avg(error).alias("mae"),
            sqrt(avg(error * error)).alias("rmse"),
        )
    )


def compute_score_impact(
    default_scores: DataFrame, documented_scores: DataFrame
) -> DataFrame:
    """Compare, per indicator and level, the scores under the default policy with those after filling all gaps."""
    group_sizes = (
        default_scores.select(*SCORE_GROUP_KEY)
        .union(documented_scores.select(*SCORE_GROUP_KEY))
        .groupBy(*SCORE_GROUP_KEY)
        .count()
    )
    groups = broadcast_if_small(
        group_sizes.withColumn("group_id", monotonically_increasing_id())
    )
    (row_count,) = groups.agg(zeroifnull(F.sum("count"))).first()
    join_key = ["group_id", "municipality_id"]
    sides = {
        "default": null_safe_join(default_scores, groups, SCORE_GROUP_KEY),
        "documented": null_safe_join(documented_scores, groups, SCORE_GROUP_KEY),
    }
    pairs = outer_join_by_key(
        join_key, "standard_value", lambda df: spread(df, row_count, *join_key), **sides
    ).join(groups, "group_id")
    in_default = col("default").isNotNull()
    in_documented = col("documented").isNotNull()
    difference = F.abs(col("default") - col("documented"))
    return (
        pairs.filter(in_default | in_documented)
        .groupBy("kpi", "municipality_type")
        .agg(
            count(difference).alias("in_both"),
            count_if(~in_documented).alias("only_default"),
            count_if(~in_default).alias("only_documented"),
            avg(difference).alias("mean_difference"),
            F.max(difference).alias("max_difference"),
        )
    )
