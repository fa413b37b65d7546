"""Sensitivity of municipality ranks to the choice of theme weights."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_list, element_at, lit, sort_array

from areascore.distributed.joins import cross_join_axis
from areascore.distributed.summaries import create_local_df
from areascore.models.profiles import Profiles
from areascore.operators.rankings import rank_descending

_RANK_QUANTILES = {"place_low": 0.05, "place_mid": 0.5, "place_high": 0.95}


def estimate_rank_intervals(
    profiles: Profiles, num_draws: int = 256, seed: int = 0
) -> DataFrame:
    """Estimate the 5th, 50th and 95th percentiles of each municipality's rank under uniformly distributed weights.

    All municipalities are ranked exactly under each of ``num_draws`` weight vectors, so the only error is the
    sampling error of the weights, which does not grow with the number of municipalities.
    """
    dimensions = len(profiles.themes)
    sampled_weights = _sample_weights(num_draws, dimensions, seed).tolist()
    weights_df = create_local_df(
        profiles.rows.sparkSession,
        [
            {"position": draw, "weights": weights}
            for draw, weights in enumerate(sampled_weights, start=1)
        ],
        "position bigint, weights array<double>",
    )
    weighted_sum = sum(
        (col("profile")[dim] * col("weights")[dim] for dim in range(dimensions)),
        lit(0.0),
    )
    trials = cross_join_axis(profiles.rows, weights_df).select(
        col("position").alias("draw"),
        "municipality_id",
        weighted_sum.alias("index_value"),
    )
    sorted_ranks = sort_array(collect_list("position"))
    return (
        rank_descending(trials, ["draw"], "index_value")
        .groupBy("municipality_id")
        .agg(
            *(
                element_at(sorted_ranks, math.ceil(q * num_draws)).alias(name)
                for name, q in _RANK_QUANTILES.items()
            )
        )
    )


def _sample_weights(num_draws: int, dimensions: int, seed: int) -> np.ndarray:
    """Sample uniformly from the simplex by normalizing exponentials, using a Latin hypercube for even coverage."""
    rng = np.random.default_rng(seed)
    strata = rng.random((num_draws, dimensions)).argsort(axis=0)
    exponentials = -np.log1p(-(strata + rng.random(strata.shape)) / num_draws)
    return exponentials / exponentials.sum(axis=1, keepdims=True)
