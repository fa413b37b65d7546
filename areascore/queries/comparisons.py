"""Queries that compare areas with each other and over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from areascore.operators import comparisons, indices, rankings, sensitivity
from areascore.queries.defaults import load_latest_total_themes, load_panel, load_scores
from areascore.queries.scores import latest_theme_index
from areascore.sources.inputs import Inputs
from areascore.vocabulary import TOTAL


def area_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank areas by overall index for each year, with the year-over-year rank change."""
    return rankings.area_ranking(indices.roll_up(load_scores(Inputs(spark, data_dir))))


def theme_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the top ten and bottom ten municipalities per theme and gender."""
    return rankings.theme_leaders(latest_theme_index(spark, data_dir))


def area_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each area's theme indices in display order, benchmarked against other areas at the same level."""
    inputs = Inputs(spark, data_dir)
    return rankings.build_scorecards(load_latest_total_themes(inputs), inputs.taxonomy)


def theme_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much the municipal ranking changes when one theme at a time is left out."""
    gender_total_scores = load_scores(Inputs(spark, data_dir), col("gender") == TOTAL)
    return sensitivity.theme_sensitivity(
        indices.theme_index(indices.aspect_index(gender_total_scores))
    )


def baseline_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the change from the baseline year to the latest year for each area and indicator."""
    return comparisons.baseline_change(
        load_scores(Inputs(spark, data_dir), comparisons.is_baseline_or_latest_year())
    )


def gender_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare women and men on the indicators that are published for both."""
    return comparisons.gender_gap(
        load_panel(Inputs(spark, data_dir), comparisons.is_split_by_gender())
    )


def county_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each municipality's value with the county and national values."""
    return comparisons.county_benchmark(load_panel(Inputs(spark, data_dir)))
