"""Task-local pairwise comparison of two blocks of shingle sets, processed in strips of rows to bound memory usage."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations_with_replacement, product

import numpy as np
import pyarrow as pa

from areascore.llm.components import connected_components
from areascore.llm.join_rules import JoinRules
from areascore.llm.shingles import PackedSets


def compare_tile(table: pa.Table, rules: JoinRules) -> pa.Table:
    """Return each node that has a match in the tile, with its local component's minimum node and its new link count."""
    tile = table.sort_by("node").combine_chunks().to_batches()[0]
    nodes = tile["node"].to_numpy()
    copy_counts = tile["copies"].to_numpy()
    link_counts = np.zeros(len(tile), np.int64)
    roots = np.arange(len(tile))
    for rows, columns in _strip_pairs(tile, rules.block_size):
        is_similar, is_counted = _compare_strips(tile, rows, columns, rules.threshold)
        link_counts[rows] += is_counted @ copy_counts[columns]
        link_counts[columns] += copy_counts[rows] @ is_counted
        left, right = np.nonzero(is_similar)
        roots = connected_components(
            len(tile), roots[rows][left], roots[columns][right]
        )[roots]
    return pa.table(
        {"node": nodes, "group": nodes[roots], "links": link_counts}
    ).filter(np.bincount(roots)[roots] > 1)


def _strip_pairs(
    tile: pa.RecordBatch, strip_size: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    block_ids = tile["block"].to_numpy()

    def split_block(block_column: str) -> list[np.ndarray]:
        indices = np.flatnonzero(block_ids == tile[block_column][0].as_py())
        return [
            indices[start : start + strip_size]
            for start in range(0, len(indices), strip_size)
        ]

    if tile["low_block"][0] == tile["high_block"][0]:
        return combinations_with_replacement(split_block("low_block"), 2)
    return product(split_block("low_block"), split_block("high_block"))


def _compare_strips(
    tile: pa.RecordBatch, left: np.ndarray, right: np.ndarray, threshold: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return masks of the pairs that meet the Jaccard threshold and of the subset counted in this tile.

    When a strip is compared with itself, only pairs above the diagonal are included.
    """
    is_self_join = left[0] == right[0]
    batch = tile.take(left if is_self_join else np.concatenate([left, right]))
    rows = slice(0, len(left))
    columns = slice(len(batch) - len(right), len(batch))

    sizes = batch["shingles"].to_numpy()
    differences = PackedSets.unpack(batch["difference"])
    distances = (
        differences.sizes[rows, None]
        + differences.sizes[columns]
        - 2 * differences.overlaps(rows, columns)
    )
    size_sums = sizes[rows, None] + sizes[columns]
    is_similar = (size_sums - distances) / (size_sums + distances) >= threshold
    if is_self_join:
        is_similar = np.triu(is_similar, 1)

    # Avoid double counting: a pair is counted by its shared core, if any, or else under its smallest shared leader.
    prior_leaders = PackedSets(
        batch["earlier"].flatten().to_numpy(),
        batch["earlier"].value_lengths().to_numpy(),
    )
    cores = PackedSets(
        batch["core"].drop_null().to_numpy(),
        batch["core"].is_valid().cast(pa.int64()).to_numpy(),
    )
    return is_similar, is_similar & (prior_leaders.overlaps(rows, columns) == 0) & (
        cores.overlaps(rows, columns) == 0
    )
