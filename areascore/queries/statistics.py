"""Queries on the raw values: distributions across areas and time series across years."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from areascore.operators import correlation, distribution, series, sketches
from areascore.operators.selection import (
    filter_finite_at_levels,
    with_numeric_area_codes,
)
from areascore.queries.defaults import load_cells
from areascore.sources.inputs import Inputs
from areascore.vocabulary import MUNICIPALITY, TOTAL


def regional_disparity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure inequality across municipalities and its between-county share."""
    municipal_df = filter_finite_at_levels(
        Inputs(spark, data_dir).observations, [MUNICIPALITY]
    )
    return distribution.compute_regional_disparity(
        with_numeric_area_codes(municipal_df)
    )


def value_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag outliers that would distort the 0-100 scale."""
    return distribution.value_outliers(
        filter_finite_at_levels(Inputs(spark, data_dir).observations)
    )


def trimmed_score_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute scoring bounds that are robust to outliers."""
    return distribution.compute_trimmed_bounds(
        filter_finite_at_levels(Inputs(spark, data_dir).observations)
    )


def indicator_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate the indicators' totals across municipalities, per year."""
    municipal_df = filter_finite_at_levels(
        Inputs(spark, data_dir).observations, [MUNICIPALITY]
    )
    return correlation.compute_indicator_correlation(
        municipal_df.filter(col("gender") == TOTAL)
    )


def approx_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every indicator's values with approximate percentiles."""
    return sketches.estimate_value_quantiles(
        filter_finite_at_levels(Inputs(spark, data_dir).observations)
    )


def approx_area_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct areas with a value by indicator, by year, by both and overall."""
    return sketches.estimate_area_counts(
        filter_finite_at_levels(Inputs(spark, data_dir).observations)
    )


def approx_percentile_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each observation's percentile score to within one point."""
    inputs = Inputs(spark, data_dir)
    return sketches.estimate_percentile_scores(load_cells(inputs), inputs.catalog)


def series_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find consecutive publication years in which an area has no value."""
    return series.find_series_gaps(
        filter_finite_at_levels(Inputs(spark, data_dir).observations)
    )


def carry_forward_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build yearly series by forward-filling each value for up to three years."""
    return series.forward_fill(load_cells(Inputs(spark, data_dir)))


def trend_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each series one year ahead from its recent linear trend."""
    return series.forecast_linear_trend(load_cells(Inputs(spark, data_dir)))
