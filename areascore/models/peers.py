"""Approximate nearest-neighbour search for similar municipalities, with bounded work per municipality.

Several random-projection trees recursively split the profiles at the median into fixed-size cells, and each cell is
searched by brute force. Close pairs that every tree separates usually share a peer, so the results are then refined
with two-hop peers until convergence. The search is approximate, but the reported distances are exact.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    collect_list,
    count,
    explode,
    lit,
    percentile_approx,
    row_number,
    sqrt,
    when,
)

from areascore.distributed.scratch import materialize
from areascore.distributed.summaries import broadcast_if_small
from areascore.distributed.tasks import register_pickle_by_value, default_num_partitions
from areascore.functions.arrays import dot, squared_distance
from areascore.functions.numbers import hash_to_unit_interval
from areascore.models.profiles import Profiles

register_pickle_by_value(__name__)

# Maximum jitter added to each projection so that identical profiles can be split. It does not affect distances.
_JITTER = 1e-9
# Two-hop refinement stops once an iteration improves at most this fraction of the result.
_CONVERGENCE_THRESHOLD = 0.01
_PAIR_KEY = ["municipality_id", "peer_id"]


def find_nearest_peers(
    profiles: Profiles, k: int = 5, cell_size: int = 1024, num_trees: int = 8
) -> DataFrame:
    """Find each municipality's approximate ``k`` nearest peers by Euclidean distance, or all if there are fewer."""
    # Keep more candidates than requested so that two-hop refinement has more paths to explore.
    num_candidates = 2 * k
    cells = assign_projection_cells(
        profiles, max(cell_size, 4 * num_candidates), num_trees
    )
    cell_pairs = (
        cells.repartition(default_num_partitions(cells.sparkSession), "tree", "cell")
        .groupBy("tree", "cell")
        .applyInArrow(
            lambda cell: _find_peers_in_cell(cell, num_candidates),
            "municipality_id long, peer_id long, distance double",
        )
    )
    neighbours = materialize(
        _keep_k_nearest(
            cell_pairs.groupBy(*_PAIR_KEY).agg(F.min("distance").alias("distance")),
            num_candidates,
        )
    )
    while True:
        neighbours = materialize(
            _refine_with_two_hop_peers(neighbours, profiles.rows, num_candidates)
        )
        (update_rate,) = (
            neighbours.filter(col("position") <= k)
            .agg(avg(col("is_new").cast("int")))
            .first()
        )
        if (update_rate or 0) <= _CONVERGENCE_THRESHOLD:
            return _keep_k_nearest(neighbours, k).select(
                "municipality_id", "position", "peer_id", "distance"
            )


def assign_projection_cells(
    profiles: Profiles, cell_size: int, num_trees: int
) -> DataFrame:
    """Assign each profile to one ``cell`` per ``tree``. The children of cell n are 2n and 2n + 1."""
    points = profiles.rows.withColumns(
        {"tree": explode(lit(list(range(num_trees)))), "cell": lit(1).cast("bigint")}
    )
    depth = (max(profiles.rows.count() - 1, 0) // cell_size).bit_length()
    dimensions = len(profiles.themes)
    for level in range(depth):
        # Each tree splits along successive axes of a random rotation.
        rng = np.random.default_rng(level // dimensions)
        directions = np.linalg.qr(
            rng.normal(size=(num_trees, dimensions, dimensions))
        ).Q[:, level % dimensions]
        jitter = _JITTER * hash_to_unit_interval(
            col("municipality_id"), col("tree"), lit(level)
        )
        projection = (
            dot(col("profile"), array(*map(lit, directions))[col("tree")]) + jitter
        )
        medians = points.groupBy("tree", "cell").agg(
            percentile_approx(projection, 0.5, 1000).alias("cut")
        )
        with_medians = points.join(broadcast_if_small(medians), ["tree", "cell"])
        child_cell = 2 * col("cell") + (projection > col("cut")).cast("int")
        points = materialize(with_medians.withColumn("cell", child_cell).drop("cut"))
    return points


def _find_peers_in_cell(cell: pa.Table, k: int) -> pa.Table:
    members = cell.sort_by("municipality_id")
    ids = members["municipality_id"].to_numpy()
    points = (
        members["profile"].combine_chunks().flatten().to_numpy().reshape(len(ids), -1)
    )
    centred = points - points.mean(axis=0)
    # The squared distance is |a|^2 + |b|^2 - 2 * dot(a, b). The first term is constant per row, so ranking can omit it.
    distance_proxy = (centred**2).sum(axis=1) - 2 * centred @ centred.T
    np.fill_diagonal(distance_proxy, np.inf)
    k = min(k, len(ids) - 1)
    query_idx = np.repeat(np.arange(len(ids)), k)
    peer_idx = np.argpartition(distance_proxy, k, axis=1)[:, :k].ravel()
    distances = np.linalg.norm(points[query_idx] - points[peer_idx], axis=1)
    return pa.table(
        {
            "municipality_id": ids[query_idx],
            "peer_id": ids[peer_idx],
            "distance": distances,
        }
    )


def _refine_with_two_hop_peers(
    neighbours: DataFrame, points: DataFrame, k: int
) -> DataFrame:
    # Skip zero-distance peers: they share the same neighbourhood, and many identical profiles would skew the join key.
    adjacency_lists = neighbours.groupBy("municipality_id").agg(
        collect_list(when(col("distance") > 0, col("peer_id"))).alias("vias"),
        when(count("*") >= k, F.max("distance")).alias("to_beat"),
    )
    first_hops = adjacency_lists.join(points, "municipality_id").withColumn(
        "via", explode("vias")
    )
    # An isolated municipality has no incoming edges, so the second hop also follows reverse edges.
    edges = (
        neighbours.select(*_PAIR_KEY, "distance")
        .union(neighbours.select(*reversed(_PAIR_KEY), "distance"))
        .distinct()
    )
    second_hops = _keep_k_nearest(edges, 2 * k).select(
        col("municipality_id").alias("via"), "peer_id"
    )
    peers = points.select(
        col("municipality_id").alias("peer_id"), col("profile").alias("peer_profile")
    )
    # Compute distances right after the join so that only pairs that can enter the top k reach the next shuffle.
    closer_pairs = (
        first_hops.join(second_hops.join(peers, "peer_id"), "via")
        .filter(col("municipality_id") != col("peer_id"))
        .withColumn(
            "distance", sqrt(squared_distance(col("profile"), col("peer_profile")))
        )
        .filter(col("to_beat").isNull() | (col("distance") < col("to_beat")))
        .select(*_PAIR_KEY, "distance")
    )
    new_pairs = (
        closer_pairs.join(neighbours, _PAIR_KEY, "left_anti")
        .distinct()
        .withColumn("is_new", lit(True))
    )
    return _keep_k_nearest(
        neighbours.select(*_PAIR_KEY, "distance", lit(False).alias("is_new")).union(
            new_pairs
        ),
        k,
        "is_new",
    )


def _keep_k_nearest(candidates: DataFrame, k: int, *tie_breakers: str) -> DataFrame:
    position = row_number().over(
        Window.partitionBy("municipality_id").orderBy(
            "distance", *tie_breakers, "peer_id"
        )
    )
    return candidates.withColumn("position", position).filter(col("position") <= k)
