"""Connected components of overlapping groups, computed by repeated graph contraction."""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col

from areascore.distributed.hot_keys import skew_join
from areascore.distributed.scratch import materialize
from areascore.llm.text import mix64


def merge_groups(members: DataFrame, edges_per_task: int = 1_000_000) -> DataFrame:
    """Merge groups that share a node. Takes materialized ``node`` and ``group`` rows and returns one row per node.

    Only the edges between groups are passed to the next round. Each task contracts a bounded number of them, producing
    fewer and larger groups until no edges remain. A merged group takes the id of an arbitrary constituent group.
    """
    node_groups = materialize(
        members.groupBy("node").agg(
            F.min("group").alias("home"), F.max("group").alias("other")
        )
    )
    shared_nodes = node_groups.filter(col("home") != col("other"))
    if shared_nodes.isEmpty():
        return node_groups.select("node", col("home").alias("group"))
    edges = materialize(
        members.join(shared_nodes, "node")
        .filter(col("group") != col("home"))
        .select("group", "home")
        .distinct()
    )
    num_edges = edges.count()
    contracted = edges.repartition(math.ceil(num_edges / edges_per_task)).mapInArrow(
        partial(_contract_components, seed=num_edges), "node long, group long"
    )
    group_mapping = merge_groups(
        materialize(contracted), edges_per_task
    ).withColumnRenamed("node", "home")
    remapped = skew_join(
        node_groups.drop("other"), materialize(group_mapping), "home", how="left"
    )
    return remapped.select("node", coalesce("group", "home").alias("group"))


def connected_components(
    num_nodes: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Label nodes 0 to ``num_nodes - 1`` with the smallest node id in their component. Runs within a single task."""
    roots = np.arange(num_nodes)
    while len(src):
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        is_unmerged = roots[src] != roots[dst]
        src = roots[src[is_unmerged]]
        dst = roots[dst[is_unmerged]]
    return roots


def _contract_components(
    batches: Iterator[pa.RecordBatch], seed: int
) -> Iterator[pa.RecordBatch]:
    endpoints = [np.column_stack([batch["group"], batch["home"]]) for batch in batches]
    if not endpoints:
        return
    endpoints = np.concatenate(endpoints).ravel()
    # Choose roots in pseudo-random order so that each round shrinks a long chain by a fraction, not by a single node.
    _, first_idx, node_idx = np.unique(
        mix64(endpoints.view(np.uint64) + np.uint64(seed)),
        return_index=True,
        return_inverse=True,
    )
    nodes = endpoints[first_idx]
    yield pa.record_batch(
        {
            "node": nodes,
            "group": nodes[
                connected_components(len(nodes), node_idx[::2], node_idx[1::2])
            ],
        }
    )
