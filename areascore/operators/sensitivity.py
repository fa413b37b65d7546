"""Leave-one-out sensitivity of the municipal ranking to each theme.

An area's index without a given theme can be derived from its pillar means, so all variants are computed from one row
per area and year rather than from one roll-up per theme.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    flatten,
    monotonically_increasing_id,
    size,
    struct,
    transform,
    try_divide,
    when,
)

from areascore.distributed.scratch import materialize
from areascore.distributed.summaries import broadcast_if_small, materialize_summary
from areascore.functions.areas import has_level
from areascore.functions.arrays import lookup_by_key
from areascore.operators.rankings import rank_descending
from areascore.vocabulary import AREA_YEAR_KEY, MUNICIPALITY, THEME_KEY, TOTAL


def theme_sensitivity(themes: DataFrame) -> DataFrame:
    """Compute, per year and theme, the mean and maximum shift in municipal rank when that theme is excluded."""
    index_variants = materialize(
        _build_index_variants(
            themes.filter(has_level(MUNICIPALITY) & (col("gender") == TOTAL))
        )
    )
    year_themes = index_variants.select(
        "year", explode("left_out").alias("theme")
    ).distinct()
    trials = materialize_summary(
        year_themes.withColumn("trial", monotonically_increasing_id())
    )

    theme = col("theme")
    excluded_themes = col("left_out")
    reduced_index = when(
        array_contains(excluded_themes, theme),
        lookup_by_key(theme, excluded_themes, col("reduced")),
    )
    trial_indices = (
        index_variants.join(broadcast_if_small(trials), "year")
        .select(
            "trial",
            "municipality_id",
            "full",
            reduced_index.otherwise(col("full")).alias("reduced"),
        )
        .dropna(subset="reduced")
    )
    result = trials.join(_compute_rank_shifts(trial_indices), "trial", "left").fillna(
        {"municipalities": 0}
    )
    return result.select("year", "theme.*", "municipalities", "mean_shift", "max_shift")


def _build_index_variants(themes: DataFrame) -> DataFrame:
    """Return the ``full`` index per area and year, and the ``reduced`` index for each theme in ``left_out``."""
    pillars = themes.groupBy(*AREA_YEAR_KEY, "del").agg(
        avg("index_value").alias("mean"),
        collect_list(struct(*THEME_KEY, "index_value")).alias("themes"),
    )
    return (
        pillars.groupBy(*AREA_YEAR_KEY)
        .agg(
            collect_list(struct("mean", "themes")).alias("pillars"),
            F.sum("mean").alias("total"),
        )
        .withColumn("variants", flatten(transform("pillars", _leave_one_theme_out)))
        .select(
            "municipality_id",
            "year",
            (col("total") / size("pillars")).alias("full"),
            col("variants.theme").alias("left_out"),
            col("variants.reduced").alias("reduced"),
        )
    )


def _leave_one_theme_out(pillar: Column) -> Column:
    """Compute the row's overall index with each theme of ``pillar`` excluded in turn; null if no themes remain."""
    sibling_count = size(pillar["themes"]) - 1
    other_pillars_sum = col("total") - pillar["mean"]

    def exclude_theme(theme: Column) -> Column:
        sibling_mean = try_divide(
            pillar["mean"] * (sibling_count + 1) - theme["index_value"], sibling_count
        )
        reduced_index = coalesce(
            (other_pillars_sum + sibling_mean) / size("pillars"),
            try_divide(other_pillars_sum, size("pillars") - 1),
        )
        return struct(
            struct(*(theme[name].alias(name) for name in THEME_KEY)).alias("theme"),
            reduced_index.alias("reduced"),
        )

    return transform(pillar["themes"], exclude_theme)


def _compute_rank_shifts(trial_indices: DataFrame) -> DataFrame:
    baseline_ranks = rank_descending(trial_indices, ["trial"], "full").select(
        "trial", "municipality_id", "reduced", col("position").alias("full_place")
    )
    rank_shift = F.abs(col("position") - col("full_place"))
    return (
        rank_descending(baseline_ranks, ["trial"], "reduced")
        .groupBy("trial")
        .agg(
            count("*").alias("municipalities"),
            avg(rank_shift).alias("mean_shift"),
            F.max(rank_shift).alias("max_shift"),
        )
    )
