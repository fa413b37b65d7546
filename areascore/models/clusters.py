"""K-means clustering of municipalities by profile.

K-means is sensitive to initialization, so multiple candidates are initialized with k-means++ and updated together,
sharing each pass over the profiles. The best candidate is then refined until the assignments converge. Every iteration
reads all profiles and sums in integer arithmetic, so the result does not depend on partitioning.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    col,
    count,
    lit,
    sequence,
    sqrt,
    struct,
    transform,
)

from areascore.distributed.summaries import (
    broadcast_if_small,
    collect_bounded,
    create_local_df,
)
from areascore.distributed.tasks import register_pickle_by_value
from areascore.functions.arrays import squared_distance
from areascore.functions.numbers import bounded_mean, comparable, hash_to_unit_interval
from areascore.models.profiles import Profiles
from areascore.vocabulary import THEME_KEY

register_pickle_by_value(__name__)

_TRIAL_ITERATIONS = 6
# Each refinement pass also tries extrapolating the last step by these factors, which saves most of the passes.
_EXTRAPOLATION_FACTORS = np.array([0.0, 0.5, 1.0, 2.0, 4.0, 8.0])
_PROFILE_SCALE = 1e9
_COST_SCALE = 1e6


def cluster_profiles(
    profiles: Profiles, num_clusters: int = 5, seed: int = 0, num_starts: int = 40
) -> tuple[DataFrame, DataFrame]:
    """Group the municipalities into ``num_clusters`` clusters, or one per distinct profile if there are fewer.

    Returns each municipality's cluster assignment and distance to the cluster mean, and the mean profile of each
    cluster. Clusters are numbered in order of their lowest municipality code.
    """
    spark = profiles.rows.sparkSession
    means_schema = "cluster int, del string, tema string, mean_index double"
    if not profiles.themes:
        members_schema = (
            "municipality_id bigint, cluster int, cluster_size bigint, distance double"
        )
        return create_local_df(spark, [], members_schema), create_local_df(
            spark, [], means_schema
        )

    points = profiles.rows.withColumn("point", transform("profile", comparable))
    candidates = _run_trial_iterations(
        points,
        _init_centres(
            points, np.empty((num_starts, 0, len(profiles.themes))), num_clusters, seed
        ),
    )
    assignments = points.withColumn(
        "nearest",
        _nearest_centre_index(_refine_best_candidate(points, candidates, seed)),
    )

    clusters = assignments.groupBy("nearest").agg(
        count("*").alias("size"),
        F.min("municipality_id").alias("first_id"),
        array(
            *(bounded_mean(col("profile")[i]) for i in range(len(profiles.themes)))
        ).alias("mean"),
    )
    sorted_clusters = sorted(
        collect_bounded(clusters, "clusters"), key=lambda cluster: cluster["first_id"]
    )
    summary_rows = [
        {
            "nearest": cluster["nearest"],
            "cluster": cluster_id,
            "cluster_size": cluster["size"],
            "mean": cluster["mean"],
        }
        for cluster_id, cluster in enumerate(sorted_clusters, start=1)
    ]
    summary = create_local_df(
        spark,
        summary_rows,
        "nearest int, cluster int, cluster_size bigint, mean array<double>",
    )
    distance = sqrt(squared_distance(col("profile"), col("mean"))).alias("distance")
    members = assignments.join(broadcast_if_small(summary), "nearest")
    means = [
        {
            "cluster": cluster["cluster"],
            **{name: theme[name] for name in THEME_KEY},
            "mean_index": mean,
        }
        for cluster in summary_rows
        for theme, mean in zip(profiles.themes, cluster["mean"])
    ]
    members = members.select("municipality_id", "cluster", "cluster_size", distance)
    return members, create_local_df(spark, means, means_schema)


def _init_centres(
    points: DataFrame, candidates: np.ndarray, num_clusters: int, seed: int
) -> np.ndarray:
    """Add each candidate's missing centres by sampling profiles weighted by squared distance to the nearest centre."""
    while (num_centres := candidates.shape[1]) < num_clusters:
        uniforms = transform(
            sequence(lit(1), lit(len(candidates))),
            lambda candidate: hash_to_unit_interval(
                col("municipality_id"), candidate, lit(num_centres), lit(seed)
            ),
        )
        batch_samples = points.select("point", uniforms.alias("lots")).mapInArrow(
            partial(_sample_weighted_points, candidates=candidates),
            "candidate long, bid double, point array<double>",
        )
        samples = sorted(
            collect_bounded(
                batch_samples.groupBy("candidate").agg(F.max(struct("bid", "point"))),
                "starts",
            )
        )
        if not all(sample["bid"] for _, sample in samples):
            break
        candidates = np.concatenate(
            [candidates, [[sample["point"]] for _, sample in samples]], axis=1
        )
    return candidates


def _run_trial_iterations(points: DataFrame, candidates: np.ndarray) -> np.ndarray:
    for _ in range(_TRIAL_ITERATIONS):
        candidates, _, _ = _run_lloyd_iteration(points, candidates)
    return candidates


def _refine_best_candidate(
    points: DataFrame, candidates: np.ndarray, seed: int
) -> np.ndarray:
    """Refine the lowest-cost candidate until its centres converge to their cluster means."""
    min_cost = np.inf
    while True:
        means, sizes, costs = _run_lloyd_iteration(points, candidates)
        # If the cost did not improve, fall back to the plain Lloyd step, which cannot cycle.
        best = costs.argmin() if costs.min() < min_cost else 0
        min_cost = min(min_cost, costs[best])
        step = means[best] - candidates[best]
        if not sizes[best].all():
            candidates = _init_centres(
                points, means[best][None, sizes[best] > 0], len(step), seed
            )
        elif step.any():
            candidates = means[best] + _EXTRAPOLATION_FACTORS[:, None, None] * step
        else:
            return means[best]


def _run_lloyd_iteration(
    points: DataFrame, candidates: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Assign profiles to each candidate's nearest centre and return the cluster means, sizes and total costs."""
    partial_sums = points.select("point").mapInArrow(
        partial(_compute_cluster_sums, candidates=candidates),
        "candidate long, cluster long, sums array<long>",
    )
    totals = (
        F.sum(col("sums")[i].cast("decimal(38, 0)"))
        for i in range(candidates.shape[2] + 2)
    )
    clusters = collect_bounded(
        partial_sums.groupBy("candidate", "cluster").agg(*totals), "clusters"
    )
    means = candidates.copy()
    sizes = np.zeros(candidates.shape[:2])
    costs = np.zeros(len(candidates), object)
    for candidate, cluster, size, cost, *sums in clusters:
        means[candidate, cluster] = [
            float(total / size) / _PROFILE_SCALE for total in sums
        ]
        sizes[candidate, cluster] = size
        costs[candidate] += int(cost)
    return means, sizes, costs


def _column_to_matrix(batch: pa.RecordBatch, col_name: str) -> np.ndarray:
    return batch[col_name].flatten().to_numpy().reshape(len(batch), -1)


def _squared_distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return ((points[:, None] - centres) ** 2).sum(axis=2)


def _sample_weighted_points(
    batches: Iterator[pa.RecordBatch], candidates: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Sample one point per candidate from each batch, with probability proportional to its weight.

    Each point's sampling key (``bid``) is its weight divided by an exponential variate; the largest key is selected.
    """
    for batch in batches:
        points = _column_to_matrix(batch, "point")
        exp_variates = -np.log(_column_to_matrix(batch, "lots")) + 1e-300
        samples = []
        for candidate, centres in enumerate(candidates):
            keys = (
                _squared_distances(points, centres).min(axis=1) if len(centres) else 1
            ) / exp_variates[:, candidate]
            samples.append(
                {
                    "candidate": candidate,
                    "bid": keys.max(),
                    "point": points[keys.argmax()],
                }
            )
        yield pa.RecordBatch.from_pylist(samples)


def _compute_cluster_sums(
    batches: Iterator[pa.RecordBatch], candidates: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Yield each cluster's size, cost and sum of profiles per batch."""
    for batch in batches:
        points = _column_to_matrix(batch, "point")
        rows = []
        for candidate, centres in enumerate(candidates):
            distances = _squared_distances(points, centres)
            nearest = distances.argmin(axis=1)
            costs = distances.min(axis=1) * _COST_SCALE
            terms = np.rint(
                np.column_stack([np.ones(len(points)), costs, points * _PROFILE_SCALE])
            ).astype(np.int64)
            for cluster in np.unique(nearest):
                rows.append(
                    {
                        "candidate": candidate,
                        "cluster": cluster,
                        "sums": terms[nearest == cluster].sum(axis=0),
                    }
                )
        yield pa.RecordBatch.from_pylist(rows)


def _nearest_centre_index(centres: np.ndarray) -> Column:
    distances = array(
        *(squared_distance(col("point"), lit(centre)) for centre in centres)
    )
    return array_min(
        transform(distances, lambda distance, i: struct(distance, i.alias("at")))
    )["at"]
