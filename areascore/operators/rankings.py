"""Rank areas within their level. Ranking groups can be of any size and are never shuffled to a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    explode,
    lag,
    lit,
    row_number,
    when,
)

from areascore.distributed.joins import cross_join_axis
from areascore.distributed.ordering import add_row_number, add_rank
from areascore.distributed.quantiles import quantile
from areascore.distributed.scratch import materialize
from areascore.distributed.summaries import broadcast_if_small
from areascore.functions.areas import has_level, is_nation
from areascore.functions.numbers import comparable
from areascore.vocabulary import AREA_KEY, AREA_YEAR_KEY, MUNICIPALITY, THEME_KEY, TOTAL


def rank_descending(
    df: DataFrame, group_key: Sequence[str], value_column: str
) -> DataFrame:
    """Add each area's descending rank within its group as ``position``, plus ``group_size``. Ties share a rank."""
    return add_rank(
        df, group_key, -comparable(col(value_column)), spread_by="municipality_id"
    )


def area_ranking(overall: DataFrame) -> DataFrame:
    """Rank areas by overall index within level, gender and year, and add the year-over-year rank change."""
    areas = materialize(
        overall.filter(~is_nation()).select(*AREA_YEAR_KEY, "index_value")
    )
    ranked = rank_descending(
        areas, ["municipality_type", "gender", "year"], "index_value"
    ).withColumnsRenamed({"position": "place", "group_size": "competitors"})
    year_window = Window.partitionBy(*AREA_KEY, "gender").orderBy("year")
    previous_rank = when(
        lag("year").over(year_window) == col("year") - 1, lag("place").over(year_window)
    )
    return ranked.withColumn("places_gained", previous_rank - col("place"))


def theme_leaders(latest_themes: DataFrame, size: int = 10) -> DataFrame:
    """Return the top and bottom ``size`` municipalities per gender and theme, breaking ties by lowest code."""
    rounded_index = comparable(col("index_value"))
    partition_key = ["gender", *THEME_KEY, "side"]
    sort_key = when(col("side") == "top", -rounded_index).otherwise(rounded_index)
    window = Window.partitionBy(*partition_key).orderBy(sort_key, "municipality_id")
    # Spark also applies the row_number limit before the shuffle, so each task shuffles only its local top N.
    return (
        latest_themes.filter(has_level(MUNICIPALITY))
        .withColumn("side", explode(lit(["top", "bottom"])))
        .withColumn("position", row_number().over(window))
        .filter(col("position") <= size)
        .select(*partition_key, "position", "municipality_id", "index_value")
    )


def number_themes_in_display_order(taxonomy: DataFrame) -> DataFrame:
    """Number the taxonomy's themes by their sort key; sorting by name would put theme 10 before theme 2."""
    themes = (
        taxonomy.dropna(subset=THEME_KEY)
        .groupBy(*THEME_KEY)
        .agg(F.min("sortering").alias("sortering"))
    )
    return add_row_number(
        themes, [], [asc_nulls_last("sortering"), "tema", "del"]
    ).select("position", *THEME_KEY)


def build_scorecards(latest_themes: DataFrame, taxonomy: DataFrame) -> DataFrame:
    """Return one row per area and theme, with the median of same-level peers and the share that score lower."""
    peer_key = ["municipality_type", *THEME_KEY]
    totals = latest_themes.filter((col("gender") == TOTAL) & ~is_nation()).select(
        *AREA_KEY, *THEME_KEY, "index_value"
    )
    ranked = add_rank(
        materialize(totals),
        peer_key,
        comparable(col("index_value")),
        spread_by="municipality_id",
    )
    medians = ranked.groupBy(*peer_key).agg(
        quantile("index_value", 0.5).alias("peer_median")
    )
    shares = ranked.select(
        *totals.columns,
        ((col("position") - 1) / col("group_size")).alias("share_below"),
    )
    return (
        cross_join_axis(
            ranked.select(*AREA_KEY).distinct(),
            number_themes_in_display_order(taxonomy),
        )
        .join(shares, [*AREA_KEY, *THEME_KEY], "left")
        .join(broadcast_if_small(medians), peer_key, "left")
        .select(
            *AREA_KEY,
            col("position").cast("int"),
            *THEME_KEY,
            "index_value",
            "peer_median",
            "share_below",
        )
    )
