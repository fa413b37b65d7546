"""Binary codes for embeddings via iterative quantisation (Gong and Lazebnik, 2011), split into hash table keys.

Sample vectors are normalised, centred, projected onto their principal axes and rotated towards the hypercube vertices.
This yields balanced bits that rarely differ between near neighbours. If one rotation provides too few bits, more are
learned from other random initialisations. Each table is keyed by its own substring of the code, as in multi-index
hashing (Norouzi, Punjani and Fleet, 2012).
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from areascore.llm.vectors import l2_normalize

MAX_KEY_BITS = 31

_MAX_TABLES = 64
_NUM_AXES = 64
_ROTATION_STEPS = 30
_NUM_PROBES = 20_000


@dataclass(frozen=True)
class Codebook:
    """Hashes vectors to ``tables`` keys. Candidate pairs share a key and are within Hamming distance ``radius``."""

    centre: np.ndarray
    planes: np.ndarray
    tables: int
    radius: int

    def keys(self, vectors: np.ndarray) -> np.ndarray:
        """Return one row of hash keys per vector."""
        key_bits = self.planes.shape[1] // self.tables
        bits = (l2_normalize(vectors) - self.centre) @ self.planes > 0
        return bits.reshape(len(vectors), self.tables, key_bits) @ (
            1 << np.arange(key_bits, dtype=np.int32)
        )


def learn_codebook(
    sample: np.ndarray, key_bits: int, threshold: float, recall: float
) -> Codebook:
    """Learn a codebook with enough hash tables to reach ``recall`` for pairs at the similarity threshold.

    Rotations are trained on half of the sample. Recall is measured on the other half, pairing each vector with a
    synthetic neighbour at exactly the threshold cosine similarity. If keys of ``key_bits`` bits need too many tables,
    they are shortened, if necessary to zero bits, which makes every pair a candidate.
    """
    rng = np.random.default_rng(0)
    unit_vectors = l2_normalize(sample)
    train = unit_vectors[: (len(unit_vectors) + 1) // 2]
    held_out = unit_vectors[len(unit_vectors) // 2 :]
    centre = train.mean(axis=0)
    anchors, neighbours = (
        vectors - centre for vectors in _generate_probes(held_out, threshold, rng)
    )
    rotations = _generate_rotated_axes(train - centre, rng)
    planes = np.zeros((len(centre), 0))
    bit_diffs = np.zeros((_NUM_PROBES, 0), bool)
    for num_bits in range(key_bits, 0, -1):
        found = np.zeros(_NUM_PROBES, bool)
        for num_tables in range(1, _MAX_TABLES + 1):
            while planes.shape[1] < (length := num_tables * num_bits):
                new_planes = next(rotations)
                planes = np.hstack([planes, new_planes])
                bit_diffs = np.hstack(
                    [
                        bit_diffs,
                        (anchors @ new_planes > 0) != (neighbours @ new_planes > 0),
                    ]
                )
            found |= ~bit_diffs[:, length - num_bits : length].any(axis=1)
            if found.mean() >= recall:
                return Codebook(
                    centre,
                    planes[:, :length],
                    num_tables,
                    int(bit_diffs[found, :length].sum(axis=1).max()),
                )
    return Codebook(centre, planes[:, :0], tables=1, radius=0)


def learn_rotation(points: np.ndarray, rotation: np.ndarray) -> np.ndarray:
    """Refine a rotation by alternating sign quantisation of the points with an orthogonal Procrustes update."""
    for _ in range(_ROTATION_STEPS):
        u, _, vh = np.linalg.svd(points.T @ np.copysign(1, points @ rotation))
        rotation = u @ vh
    return rotation


def _generate_rotated_axes(
    centred: np.ndarray, rng: np.random.Generator
) -> Iterator[np.ndarray]:
    axes = np.linalg.eigh(centred.T @ centred).eigenvectors[:, -_NUM_AXES:]
    projected = centred @ axes
    num_axes = axes.shape[1]
    while True:
        yield axes @ learn_rotation(
            projected, np.linalg.qr(rng.normal(size=(num_axes, num_axes))).Q
        )


def _generate_probes(
    vectors: np.ndarray, threshold: float, rng: np.random.Generator
) -> tuple[np.ndarray, np.ndarray]:
    """Pair sampled unit vectors with copies rotated by the threshold angle.

    The rotations follow directions in which the sample varies, since those flip the most bits.
    """
    anchors, first, second = vectors[rng.integers(len(vectors), size=(3, _NUM_PROBES))]
    directions = first - second + rng.normal(scale=1e-6, size=anchors.shape)
    directions -= anchors * (directions * anchors).sum(axis=1, keepdims=True)
    return anchors, threshold * anchors + math.sqrt(1 - threshold**2) * l2_normalize(
        directions
    )
