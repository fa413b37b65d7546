"""Imputation with a least-squares fit of ``value = area effect + year effect``, per indicator and gender.

Given the year effects, an area's effect is the mean of its residuals. Eliminating the area effects this way leaves
one equation per year, regardless of the number of areas. Spark aggregates the coefficients across areas, and the
resulting small system is solved directly, without iteration.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    get,
    map_from_entries,
    size,
    struct,
    transform,
)

from areascore.distributed.joins import null_safe_join
from areascore.distributed.scratch import materialize
from areascore.distributed.summaries import broadcast_if_small
from areascore.distributed.tasks import register_pickle_by_value
from areascore.functions.arrays import array_mean
from areascore.operators.series import collect_yearly_series
from areascore.vocabulary import CELL_KEY, SERIES_KEY

register_pickle_by_value(__name__)

_MODEL_KEY = ["kpi", "gender"]
_EQUATIONS_SCHEMA = "kpi string, gender string, year int, other_year int, coefficient double, target double"
_EFFECTS_SCHEMA = "kpi string, gender string, year int, effect double, component int"


def impute_with_fixed_effects(cells: DataFrame) -> DataFrame:
    """Estimate each null cell whose area and year are in the same connected component of observed values.

    Other null cells are not identifiable from the fit and are omitted from the result.
    """
    series = materialize(
        collect_yearly_series(cells).select(
            *SERIES_KEY,
            F.filter("points", lambda point: point["value"].isNotNull()).alias("known"),
            F.filter("points", lambda point: point["value"].isNull())["year"].alias(
                "gaps"
            ),
        )
    ).where(size("known") > 0)
    effects_by_year = map_from_entries(
        collect_list(struct("year", struct("effect", "component")))
    )
    models = (
        _fit_year_effects(series)
        .groupBy(*_MODEL_KEY)
        .agg(effects_by_year.alias("by_year"))
    )

    effects = col("by_year")
    area_effect = array_mean(
        transform(
            "known", lambda point: point["value"] - effects[point["year"]]["effect"]
        )
    )
    return (
        null_safe_join(
            series.where(size("gaps") > 0), broadcast_if_small(models), _MODEL_KEY
        )
        .withColumns(
            {
                "area_effect": area_effect,
                "component": effects[get("known.year", 0)]["component"],
            }
        )
        .withColumn("year", explode("gaps"))
        .where(effects[col("year")]["component"] == col("component"))
        .select(
            *CELL_KEY,
            (col("area_effect") + effects[col("year")]["effect"]).alias("estimate"),
        )
    )


def _fit_year_effects(series: DataFrame) -> DataFrame:
    observed = series.select(
        *_MODEL_KEY,
        col("known.year").alias("years"),
        col("known.value").alias("values"),
    )
    return (
        observed.sortWithinPartitions(*_MODEL_KEY)
        .mapInPandas(_build_partial_equations, _EQUATIONS_SCHEMA)
        .groupBy(*_MODEL_KEY, "year", "other_year")
        .agg(F.sum("coefficient").alias("coefficient"), F.sum("target").alias("target"))
        .groupBy(*_MODEL_KEY)
        .applyInPandas(_solve_normal_equations, _EFFECTS_SCHEMA)
    )


def _build_partial_equations(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Yield each batch's partial sums of the normal equations, with the right-hand side stored on the diagonal."""
    for batch in batches:
        for _, series in batch.groupby(_MODEL_KEY, dropna=False):
            counts = series["years"].map(len).to_numpy()
            area_idx = np.repeat(np.arange(len(series)), counts)
            years, year_idx = np.unique(
                np.concatenate(series["years"].to_numpy()), return_inverse=True
            )
            values = np.concatenate(series["values"].to_numpy())
            demeaned = values - (np.bincount(area_idx, values) / counts)[area_idx]

            incidence = np.zeros((len(series), len(years)))
            incidence[area_idx, year_idx] = 1.0
            coefficients = np.diag(incidence.sum(axis=0)) - incidence.T @ (
                incidence / counts[:, None]
            )
            yield pd.DataFrame(
                {
                    **series[_MODEL_KEY].iloc[0],
                    "year": np.repeat(years, len(years)),
                    "other_year": np.tile(years, len(years)),
                    "coefficient": coefficients.ravel(),
                    "target": np.diag(np.bincount(year_idx, demeaned)).ravel(),
                }
            )


def _solve_normal_equations(equations: pd.DataFrame) -> pd.DataFrame:
    """Solve for the year effects, which are identified only up to a constant within each connected component."""
    matrix = equations.pivot(
        index="year", columns="other_year", values="coefficient"
    ).fillna(0.0)
    coefficients = matrix.to_numpy()
    targets = equations.groupby("year")["target"].sum().to_numpy()
    num_years = len(matrix)

    reachable = np.linalg.matrix_power(
        (coefficients != 0) | np.eye(num_years, dtype=bool), num_years
    )
    component = reachable.argmax(axis=1)
    is_free = component != np.arange(num_years)
    effects = np.zeros(num_years)
    effects[is_free] = np.linalg.solve(
        coefficients[np.ix_(is_free, is_free)], targets[is_free]
    )
    return pd.DataFrame(
        {
            **equations[_MODEL_KEY].iloc[0],
            "year": matrix.index,
            "effect": effects,
            "component": component,
        }
    )
