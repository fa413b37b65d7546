"""Per-indicator ridge regression that imputes missing municipal values from other years, areas and indicators.

Values are standardized by their slice's mean and their indicator's standard deviation. Each cell's features are
computed from related cells and exclude its own value. This avoids target leakage, so training cells and missing
cells give the model the same kind of input.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    expr,
    last,
    stddev_pop,
    try_divide,
    when,
    zeroifnull,
)

from areascore.distributed.scratch import materialize
from areascore.distributed.summaries import (
    broadcast_if_small,
    collect_bounded,
    materialize_summary,
    create_local_df,
)
from areascore.functions.areas import county_number
from areascore.operators.selection import deduplicate_by_group
from areascore.vocabulary import CELL_KEY, DEFAULT_RULES, SLICE_KEY, Rules

# own_level: the mean of the series' other years.
# nearby_years: the mean deviation of the nearest earlier and later years from that level.
# county_level: the mean of the county's other municipalities, used only when the series has no other year.
# county_movement, area_movement: the mean deviation from their own levels in that year of the county's other
# municipalities, and of the area's other indicators and genders, respectively.
FEATURES = (
    "own_level",
    "nearby_years",
    "county_level",
    "county_movement",
    "area_movement",
)

_HOLDOUT_MODULUS = 10
_RIDGE_PENALTY = 1.0


@dataclass(frozen=True)
class ImputationResult:
    """A fitted imputation model with its estimates and holdout errors.

    Attributes:
        model: Each slice's ``centre``, with its indicator's ``deviation`` and ``coefficients`` for ``FEATURES``.
        estimates: The estimate for every null or held-out cell.
        errors: Per-indicator holdout MAE of the model and of the county-mean baseline, in standard deviations.
    """

    model: DataFrame
    estimates: DataFrame
    errors: DataFrame


def fit_and_impute(cells: DataFrame, rules: Rules = DEFAULT_RULES) -> ImputationResult:
    """Fit on 90% of the municipal values, then estimate both the 10% holdout set and the nulls."""
    slices, deduplicated = deduplicate_by_group(cells, SLICE_KEY)
    is_holdout = (col("municipality_id") + col("year")) % _HOLDOUT_MODULUS == 0
    training_value = when(~is_holdout, col("value"))
    split_df = (
        materialize(deduplicated)
        .join(slices, "group_id")
        .withColumn("training", training_value)
    )

    scaling_stats = materialize_summary(_compute_scaling_stats(split_df))
    features_df = materialize(
        _with_features(
            split_df.join(
                broadcast_if_small(scaling_stats.drop(*SLICE_KEY)), "group_id"
            ),
            rules,
        )
    )
    model = scaling_stats.join(_fit_ridge(features_df.join(slices, "group_id")), "kpi")

    predicted_z = sum(
        col(name) * col("coefficients")[i] for i, name in enumerate(FEATURES)
    )
    predictions = (
        features_df.filter(col("z").isNull())
        .join(broadcast_if_small(model), "group_id")
        .withColumn("estimate", col("centre") + col("deviation") * predicted_z)
    )
    estimates = predictions.select(
        *CELL_KEY, col("value").isNotNull().alias("held_out"), "estimate"
    )
    return ImputationResult(
        model.drop("group_id"), estimates, _compute_holdout_errors(predictions)
    )


def _compute_scaling_stats(split_df: DataFrame) -> DataFrame:
    kpi_stats = split_df.groupBy("kpi").agg(
        avg("training").alias("mean"), stddev_pop("training").alias("deviation")
    )
    slice_means = split_df.groupBy("group_id", *SLICE_KEY).agg(
        avg("training").alias("centre")
    )
    return (
        slice_means.join(kpi_stats.dropna(), "kpi")
        .withColumn("centre", coalesce("centre", "mean"))
        .drop("mean")
    )


def _with_features(cells: DataFrame, rules: Rules) -> DataFrame:
    """Add the feature columns. Every window's partition key includes the county, so they all share one shuffle."""
    z = (col("training") - col("centre")) / when(
        col("deviation") > 0, col("deviation")
    ).otherwise(1.0)
    df = cells.withColumns(
        {"z": z, "county": county_number(col("municipality_id"), rules)}
    ).repartition("county")

    series_window = Window.partitionBy(
        "municipality_id", "county", "kpi", "gender"
    ).orderBy("year")
    county_slice_window = Window.partitionBy("county", "group_id")
    area_year_window = Window.partitionBy("municipality_id", "county", "year")
    prev_z = last("z", ignorenulls=True).over(
        series_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    next_z = expr("lead(z) IGNORE NULLS").over(series_window)
    full_series_window = series_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    nearby_mean = coalesce((col("before") + col("after")) / 2, "before", "after")
    return (
        df.withColumns(
            {
                "own_level": _leave_one_out_mean("z", full_series_window),
                "before": prev_z,
                "after": next_z,
            }
        )
        .withColumns(
            {
                "nearby_years": nearby_mean - col("own_level"),
                "movement": col("z") - col("own_level"),
            }
        )
        .withColumn("area_movement", _leave_one_out_mean("movement", area_year_window))
        .withColumns(
            {
                "county_mean": _leave_one_out_mean("z", county_slice_window),
                "county_movement": _leave_one_out_mean("movement", county_slice_window),
            }
        )
        .withColumn("county_level", when(col("own_level").isNull(), col("county_mean")))
        .fillna(0.0, FEATURES)
        .select("group_id", "municipality_id", "value", "z", "county_mean", *FEATURES)
    )


def _leave_one_out_mean(col_name: str, window: WindowSpec) -> Column:
    value = col(col_name)
    other_count = count(value).over(window) - value.isNotNull().cast("int")
    return try_divide(F.sum(value).over(window) - zeroifnull(value), other_count)


def _fit_ridge(features_df: DataFrame) -> DataFrame:
    """Aggregate each indicator's normal equations in Spark and solve them on the driver with a ridge penalty."""
    sums = array(
        *(array(*(F.sum(col(a) * col(b)) for b in (*FEATURES, "z"))) for a in FEATURES)
    )
    equations = features_df.filter(col("z").isNotNull()).groupBy("kpi").agg(sums)
    model_rows = []
    for kpi, matrix_rows in collect_bounded(equations, "indicators"):
        matrix = np.array(matrix_rows)
        coefficients = np.linalg.solve(
            matrix[:, :-1] + _RIDGE_PENALTY * np.eye(len(FEATURES)), matrix[:, -1]
        )
        model_rows.append({"kpi": kpi, "coefficients": coefficients.tolist()})
    return create_local_df(
        features_df.sparkSession, model_rows, "kpi string, coefficients array<double>"
    )


def _compute_holdout_errors(predictions: DataFrame) -> DataFrame:
    def standardized_mae(estimate: Column) -> Column:
        return avg(try_divide(F.abs(estimate - col("value")), "deviation"))

    holdout_df = predictions.dropna(subset=["value", "county_mean"]).filter(
        col("deviation") > 0
    )
    return holdout_df.groupBy("kpi").agg(
        count("*").alias("held_out"),
        standardized_mae(col("estimate")).alias("model_error"),
        standardized_mae(col("centre") + col("deviation") * col("county_mean")).alias(
            "baseline_error"
        ),
    )
