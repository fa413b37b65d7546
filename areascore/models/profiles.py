"""Municipality profiles: feature vectors that hold the latest index value for each theme."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, lit, when

from areascore.distributed.scratch import materialize
from areascore.distributed.summaries import collect_bounded
from areascore.functions.areas import has_level
from areascore.functions.numbers import bounded_mean, comparable
from areascore.vocabulary import MUNICIPALITY, THEME_KEY, TOTAL


@dataclass(frozen=True)
class Profiles:
    """Profile vectors for all municipalities, with metadata for each dimension.

    Attributes:
        themes: One entry per dimension, with ``del``, ``tema``, the theme's ``mean`` and whether it ``varies``.
        rows: One row per ``municipality_id``, with its ``profile`` array.
    """

    themes: list[Row]
    rows: DataFrame


def build_theme_profiles(latest_themes: DataFrame) -> Profiles:
    """Build the profiles from the gender totals, imputing missing values with the theme's mean."""
    totals = latest_themes.filter(has_level(MUNICIPALITY) & (col("gender") == TOTAL))
    indices = materialize(totals.select("municipality_id", *THEME_KEY, "index_value"))
    value = col("index_value")
    theme_stats = indices.groupBy(*THEME_KEY).agg(
        bounded_mean(value).alias("mean"),
        (comparable(F.min(value)) < comparable(F.max(value))).alias("varies"),
    )
    themes = sorted(collect_bounded(theme_stats, "themes"))

    features = []
    for theme in themes:
        theme_value = F.max(
            when((col("del") == theme["del"]) & (col("tema") == theme["tema"]), value)
        )
        features.append(coalesce(theme_value, lit(theme["mean"])))
    profile = array(*features).cast("array<double>").alias("profile")
    return Profiles(
        themes, materialize(indices.groupBy("municipality_id").agg(profile))
    )
