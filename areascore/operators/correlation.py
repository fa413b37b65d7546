"""Pairwise correlation between indicators across municipalities, used to detect redundant indicators."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, lit, sqrt, struct, try_divide, when

from areascore.distributed.scratch import materialize
from areascore.distributed.tasks import register_pickle_by_value
from areascore.functions.numbers import clamp

register_pickle_by_value(__name__)

_PAIR_KEY = ("year", "kpi_a", "kpi_b")
_MOMENT_COLUMNS = (
    "n",
    "product",
    *(f"{name}_{side}" for side in "ab" for name in ("mean", "square", "min", "max")),
)
_PARTIALS_SCHEMA = "year int, kpi_a string, kpi_b string, " + ", ".join(
    f"{name} double" for name in _MOMENT_COLUMNS
)


def compute_indicator_correlation(values: DataFrame, min_areas: int = 3) -> DataFrame:
    """Compute the Pearson correlation per year and indicator pair, over the areas that have both values.

    ``values`` must be finite observations for one level and gender. To avoid creating a row per pair of values, each
    batch of areas is reduced to centred moments per indicator pair, and Spark merges these partial aggregates.
    """
    area_readings = values.groupBy("municipality_id", "year").agg(
        collect_set(struct("kpi", "value")).alias("readings")
    )
    sorted_readings = area_readings.select("year", "readings").sortWithinPartitions(
        "year"
    )
    partials = materialize(
        sorted_readings.mapInArrow(_compute_partial_moments, _PARTIALS_SCHEMA)
    )

    n = col("n")
    means = partials.groupBy(*_PAIR_KEY).agg(
        *((F.sum(n * col(f"mean_{side}")) / F.sum(n)).alias(side) for side in "ab")
    )
    delta_a = col("mean_a") - col("a")
    delta_b = col("mean_b") - col("b")
    co_moment = F.sum(col("product") + n * delta_a * delta_b)
    denominator = sqrt(F.sum(col("square_a") + n * delta_a**2)) * sqrt(
        F.sum(col("square_b") + n * delta_b**2)
    )
    both_vary = (F.min("min_a") < F.max("max_a")) & (F.min("min_b") < F.max("max_b"))
    correlation = when(
        both_vary, clamp(try_divide(co_moment, denominator), lit(-1.0), lit(1.0))
    )
    return (
        partials.join(means, list(_PAIR_KEY))
        .groupBy(*_PAIR_KEY)
        .agg(F.sum(n).cast("bigint").alias("n"), correlation.alias("correlation"))
        .filter(n >= min_areas)
    )


def _compute_partial_moments(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        years = batch["year"].to_numpy()
        for year in np.unique(years):
            kpis, matrix = _pivot_to_matrix(batch["readings"].filter(years == year))
            idx_a, idx_b = np.triu_indices(len(kpis), k=1)
            if len(idx_a):
                moments = np.hstack(
                    [
                        _compute_pairwise_moments(matrix, row_idx)
                        for row_idx in range(len(kpis) - 1)
                    ]
                )
                keys = [np.full(len(idx_a), year), kpis.take(idx_a), kpis.take(idx_b)]
                yield pa.record_batch(
                    [*keys, *moments], names=[*_PAIR_KEY, *_MOMENT_COLUMNS]
                ).filter(moments[0] > 0)


def _pivot_to_matrix(readings: pa.ListArray) -> tuple[pa.Array, np.ndarray]:
    """Pivot a batch to one row per indicator, sorted by ID, and one column per area. Missing values are NaN."""
    flattened = readings.flatten()
    encoded = flattened.field("kpi").dictionary_encode()
    sort_order = np.argsort(encoded.dictionary.to_numpy(zero_copy_only=False))
    matrix = np.full((len(sort_order), len(readings)), np.nan)
    matrix[encoded.indices.to_numpy(), readings.value_parent_indices().to_numpy()] = (
        flattened.field("value").to_numpy()
    )
    return encoded.dictionary.take(sort_order), matrix[sort_order]


def _compute_pairwise_moments(matrix: np.ndarray, row_idx: int) -> np.ndarray:
    """Compute the moments of indicator ``row_idx`` paired with each later one, over the areas that have both values."""
    both_present = ~np.isnan(matrix[row_idx]) & ~np.isnan(matrix[row_idx + 1 :])
    count = both_present.sum(axis=1)
    centred, moments = [], []
    for values in (matrix[row_idx], matrix[row_idx + 1 :]):
        mean = np.where(both_present, values, 0.0).sum(axis=1) / np.maximum(count, 1)
        centred.append(np.where(both_present, values - mean[:, None], 0.0))
        minimum = np.where(both_present, values, np.inf).min(axis=1)
        maximum = np.where(both_present, values, -np.inf).max(axis=1)
        moments += [
            mean,
            np.einsum("ij,ij->i", centred[-1], centred[-1]),
            minimum,
            maximum,
        ]
    return np.vstack([count, np.einsum("ij,ij->i", *centred), *moments])
