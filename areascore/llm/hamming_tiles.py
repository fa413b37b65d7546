"""Task-local search of Hamming table tiles: retrieve candidates by binary code, then rerank by cosine similarity.

A shard holds a few thousand rows of complete tiles. A tile is a small bucket of one table, or two blocks of a large
bucket. Pairs are generated in bounded batches and never leave the task, which emits at most one row per input row.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from areascore.llm.components import connected_components
from areascore.llm.vectors import to_matrix, rescale_rows

# A row's side in its tile. WHOLE rows are compared with every other row; LOW and HIGH only with the opposite side.
WHOLE, LOW, HIGH = 0, -1, 1


def retrieve(shard: pa.Table, radius: int) -> pa.Table:
    """Return the rows that have at least one candidate match in their tile."""
    batch = _sort_by_tile(shard)
    has_candidate = np.zeros(len(batch), bool)
    for left, right in _find_candidate_pairs(batch, radius):
        has_candidate[left] = has_candidate[right] = True
    return pa.table(batch.filter(has_candidate))


def rerank(shard: pa.Table, radius: int, width: int, threshold: float) -> pa.Table:
    """Return each ``node`` with a cosine-verified link, the smallest node in its component, and its link count."""
    batch = _sort_by_tile(shard)
    vectors = rescale_rows(to_matrix(batch["embedding"], width))
    copies = batch["copies"].to_numpy()
    norms = np.linalg.norm(vectors, axis=1)
    nodes, node_idx = np.unique(batch["node"].to_numpy(), return_inverse=True)
    link_counts = np.zeros(len(nodes), np.int64)
    roots = np.arange(len(nodes))
    for left, right in _find_candidate_pairs(batch, radius):
        is_linked = (
            np.vecdot(vectors[left], vectors[right]) / (norms[left] * norms[right])
            >= threshold
        )
        left, right = left[is_linked], right[is_linked]
        np.add.at(link_counts, node_idx[left], copies[right])
        np.add.at(link_counts, node_idx[right], copies[left])
        roots = connected_components(
            len(nodes), roots[node_idx[left]], roots[node_idx[right]]
        )[roots]
    return pa.table(
        {"node": nodes, "group": nodes[roots], "links": link_counts}
    ).filter(link_counts > 0)


def _sort_by_tile(shard: pa.Table) -> pa.RecordBatch:
    return shard.sort_by("tile").combine_chunks().to_batches()[0]


def _find_candidate_pairs(
    batch: pa.RecordBatch, radius: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield index pairs within the Hamming radius, skipping those covered by an earlier table or a shared core."""
    tiles, tables, sides, cores = (
        batch[name].to_numpy() for name in ("tile", "table", "side", "core")
    )
    keys = batch["keys"].flatten().to_numpy().reshape(len(batch), -1)
    tile_ends = np.searchsorted(tiles, tiles, side="right")
    active = np.arange(len(batch))
    for offset in range(1, int((tile_ends - active).max())):
        active = active[active + offset < tile_ends[active]]
        left = active[
            (sides[active] == -sides[active + offset])
            & (cores[active] != cores[active + offset])
        ]
        diff_bits = keys[left] ^ keys[left + offset]
        within_radius = np.bitwise_count(diff_bits).sum(axis=1) <= radius
        left = left[within_radius & (diff_bits.argmin(axis=1) == tables[left])]
        if len(left):
            yield left, left + offset
