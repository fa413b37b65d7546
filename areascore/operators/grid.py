"""Build the dense grid of indicators, genders, years and areas, with explicit rows for absent cells."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, collect_set, explode, lit, struct, when

from areascore.distributed.joins import null_safe_join, cross_join_axis
from areascore.distributed.ordering import add_row_number
from areascore.distributed.summaries import collect_bounded, materialize_summary
from areascore.functions.areas import is_nation
from areascore.functions.arrays import lookup_by_key
from areascore.vocabulary import CELL_KEY, COUNTY, SERIES_KEY, SLICE_KEY


def dense_grid(cells: DataFrame, areas: DataFrame) -> DataFrame:
    """Return one row per observed indicator-gender pair, year and area; ``reported`` flags rows in the source.

    The join uses one row per series. Years multiply the row count, so they are exploded after the last shuffle.
    """
    slices = materialize_summary(cells.select(*SLICE_KEY).distinct())
    years = sorted(
        year for (year,) in collect_bounded(slices.select("year").distinct(), "years")
    )
    kpi_gender_pairs = add_row_number(
        slices.select("kpi", "gender").distinct(), [], ["kpi", "gender"]
    )

    series = cells.groupBy(*SERIES_KEY).agg(
        collect_set(struct("year", "municipality_type", "value")).alias("sent")
    )
    series_spine = cross_join_axis(
        areas.select("municipality_id", "region_group"), kpi_gender_pairs
    )
    # Force a sort-merge join: Spark estimates size from the compressed files and might broadcast all observations.
    grid = (
        null_safe_join(series_spine, series.hint("merge"), SERIES_KEY, "left")
        .withColumn("sent_years", col("sent.year"))
        .withColumn("year", explode(lit(years).cast("array<int>")))
        .withColumn("cell", lookup_by_key(col("year"), col("sent_years"), col("sent")))
    )
    return grid.select(
        *CELL_KEY,
        "region_group",
        coalesce("cell.municipality_type", when(is_nation(), COUNTY)).alias(
            "municipality_type"
        ),
        "cell.value",
        col("cell").isNotNull().alias("reported"),
    )
