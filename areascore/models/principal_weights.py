"""Data-driven theme weights, derived from the first principal component of the profiles."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from areascore.distributed.summaries import create_local_df
from areascore.models.profiles import Profiles

_WEIGHTS_SCHEMA = (
    "del string, tema string, loading double, weight double, explained_share double"
)


def compute_principal_weights(profiles: Profiles) -> DataFrame:
    """Return each non-constant theme's loading and weight (the squared loading), and the explained variance ratio."""
    spark = profiles.rows.sparkSession
    varying_dims = [dim for dim, theme in enumerate(profiles.themes) if theme["varies"]]
    if not varying_dims:
        return create_local_df(spark, [], _WEIGHTS_SCHEMA)

    eigenvalues, eigenvectors = np.linalg.eigh(
        _compute_correlation_matrix(profiles, varying_dims)
    )
    loadings = (
        eigenvectors[:, -1] if eigenvectors[:, -1].sum() >= 0 else -eigenvectors[:, -1]
    )
    explained_share = eigenvalues[-1] / len(varying_dims)
    records = [
        {
            **profiles.themes[dim].asDict(),
            "loading": loading,
            "weight": loading**2,
            "explained_share": explained_share,
        }
        for dim, loading in zip(varying_dims, loadings)
    ]
    return create_local_df(spark, records, _WEIGHTS_SCHEMA)


def _compute_correlation_matrix(
    profiles: Profiles, dimensions: list[int]
) -> np.ndarray:
    centred = [col("profile")[dim] - profiles.themes[dim]["mean"] for dim in dimensions]
    row_idx, col_idx = np.triu_indices(len(dimensions))
    sums = profiles.rows.agg(
        *(F.sum(centred[i] * centred[j]) for i, j in zip(row_idx, col_idx))
    ).first()
    scatter = np.zeros((len(dimensions), len(dimensions)))
    scatter[row_idx, col_idx] = scatter[col_idx, row_idx] = sums
    norms = np.sqrt(np.diag(scatter))
    return scatter / np.outer(norms, norms)
