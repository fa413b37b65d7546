"""Roll up equal-weight indices through the taxonomy: scores, aspects, themes, pillars, overall.

Each level is the mean of its available children, so an aspect has the same weight regardless of its indicator count.
The first step shuffles by area, gender and year, and later steps reuse that partitioning. Scores already bucketed by
those columns need no shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, lit, min_by, rint, struct

from areascore.distributed.summaries import broadcast_if_small
from areascore.functions.numbers import comparable
from areascore.operators.catalog import get_indicator_metadata
from areascore.operators.coverage import with_full_coverage
from areascore.vocabulary import (
    AREA_KEY,
    AREA_YEAR_KEY,
    ASPECT_KEY,
    PILLAR_KEY,
    THEME_KEY,
)


def select_indexable_scores(
    scores: DataFrame, partition_key: Sequence[str] = AREA_YEAR_KEY
) -> DataFrame:
    """Keep non-null scores that have a complete taxonomy path, repartitioned by ``partition_key``."""
    return _drop_incomplete_scores(scores).repartition(*partition_key)


def aspect_index(scores: DataFrame, *, is_bucketed: bool = False) -> DataFrame:
    """Average scores per area, gender, year and aspect. Set ``is_bucketed`` if bucketed by area, gender and year."""
    return (
        (
            _drop_incomplete_scores(scores)
            if is_bucketed
            else select_indexable_scores(scores)
        )
        .groupBy(*AREA_YEAR_KEY, *ASPECT_KEY)
        .agg(avg("standard_value").alias("index_value"), count("*").alias("indicators"))
    )


def with_catalog_counts(aspects: DataFrame, catalog: DataFrame) -> DataFrame:
    """Add each aspect's catalog indicator count to the aspect indices, as a measure of completeness."""
    indicator_counts = (
        get_indicator_metadata(catalog)
        .groupBy(*ASPECT_KEY)
        .agg(count("*").alias("catalogued"))
    )
    return aspects.join(broadcast_if_small(indicator_counts), list(ASPECT_KEY)).select(
        *aspects.columns, "catalogued"
    )


def theme_index(aspects: DataFrame) -> DataFrame:
    """Average aspect indices per theme."""
    return aspects.groupBy(*AREA_YEAR_KEY, *THEME_KEY).agg(
        avg("index_value").alias("index_value"),
        count("*").alias("aspects"),
        F.sum("indicators").alias("indicators"),
    )


def pillar_index(themes: DataFrame) -> DataFrame:
    """Average theme indices per pillar and identify the lowest-scoring theme, breaking ties by name."""
    return themes.groupBy(*AREA_YEAR_KEY, *PILLAR_KEY).agg(
        avg("index_value").alias("index_value"),
        count("*").alias("themes"),
        min_by("tema", struct(comparable(col("index_value")), "tema")).alias(
            "weakest_theme"
        ),
        F.sum("indicators").alias("indicators"),
    )


def overall_index(pillars: DataFrame) -> DataFrame:
    """Average pillar indices per area, gender and year."""
    return pillars.groupBy(*AREA_YEAR_KEY).agg(
        avg("index_value").alias("index_value"),
        count("*").alias("pillars"),
        F.sum("themes").alias("themes"),
        F.sum("indicators").alias("indicators"),
    )


def roll_up(scores: DataFrame, *, is_bucketed: bool = False) -> DataFrame:
    """Aggregate scores through every taxonomy level to the overall index."""
    return overall_index(
        pillar_index(theme_index(aspect_index(scores, is_bucketed=is_bucketed)))
    )


def roll_up_variants(scores: DataFrame, score_columns: Sequence[str]) -> DataFrame:
    """Roll up several score columns to their overall indices in one pass. Nulls are ignored per column."""
    df = (
        scores.dropna(subset=ASPECT_KEY)
        .dropna(how="all", subset=score_columns)
        .repartition(*AREA_YEAR_KEY)
    )
    for level_key in (ASPECT_KEY, THEME_KEY, PILLAR_KEY, ()):
        df = df.groupBy(*AREA_YEAR_KEY, *level_key).agg(
            *(avg(name).alias(name) for name in score_columns)
        )
    return df


def latest_theme_index(scores: DataFrame) -> DataFrame:
    """Compute each area's current theme indices, using the latest year of each indicator."""
    area_gender_key = [*AREA_KEY, "gender"]
    latest = with_full_coverage(scores).filter(col("year") == col("maxar"))
    aspects = (
        select_indexable_scores(latest, area_gender_key)
        .groupBy(*area_gender_key, *ASPECT_KEY)
        .agg(
            avg("standard_value").alias("index_value"),
            count("*").alias("indicators"),
            F.min("year").alias("oldest_year"),
            F.max("year").alias("newest_year"),
        )
    )
    return aspects.groupBy(*area_gender_key, *THEME_KEY).agg(
        avg("index_value").alias("index_value"),
        F.sum("indicators").alias("indicators"),
        F.min("oldest_year").alias("oldest_year"),
        F.max("newest_year").alias("newest_year"),
    )


def with_weights(scores: DataFrame) -> DataFrame:
    """Add each score's effective ``weight`` in its area's overall index. Expects ``select_indexable_scores`` output."""
    scores = scores.withColumn("weight", lit(1.0))
    # Working bottom-up, each child's weights sum to 1, so the sum over a parent equals its child count.
    for parent_key in (ASPECT_KEY, THEME_KEY, PILLAR_KEY, ()):
        child_count = rint(
            F.sum("weight").over(Window.partitionBy(*AREA_YEAR_KEY, *parent_key))
        )
        scores = scores.withColumn("weight", col("weight") / child_count)
    return scores


def compute_contributions(scores: DataFrame) -> DataFrame:
    """Return each score's effective ``weight`` in its area's overall index and the ``points`` it contributes."""
    points = (col("weight") * col("standard_value")).alias("points")
    return with_weights(select_indexable_scores(scores)).select(
        *AREA_YEAR_KEY, "kpi", "weight", points
    )


def _drop_incomplete_scores(scores: DataFrame) -> DataFrame:
    return scores.dropna(subset=["standard_value", *ASPECT_KEY])
