"""Task-local operations on word shingle sets: fingerprints, MinHash sketches and exact intersection sizes."""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from areascore.llm.text import (
    SPACE,
    CharacterBatch,
    mix64,
    counts_to_offsets,
    counts_to_parent_indices,
    iter_batch_slices,
    hash_ngrams,
)

SKETCH_TOKENS = 128
TOKEN_BYTES = 2
HASH_BYTES = 8
SUMMARY_TYPE = "fingerprint binary, shingles long, sketch binary"

_HASH_MULTIPLIERS = (
    mix64(np.arange(1, SKETCH_TOKENS + 1, dtype=np.uint64)).astype(np.uint32) | 1
)
_MATRIX_CELLS = 1 << 22


@dataclass(frozen=True)
class PackedSets:
    """A collection of sets stored as a flat array of members and an array of set sizes."""

    members: np.ndarray
    sizes: np.ndarray

    @classmethod
    def unpack(cls, packed: pa.Array) -> PackedSets:
        """Deserialize a binary column in which each value holds one set's concatenated hashes."""
        sizes = pc.binary_length(packed).to_numpy().astype(np.int64) // HASH_BYTES
        return cls(np.frombuffer(b"".join(packed.to_pylist()), np.uint64), sizes)

    def overlaps(self, rows: slice, columns: slice) -> np.ndarray:
        """Return the matrix of intersection sizes between the sets in ``rows`` and the sets in ``columns``."""
        member_ids = pa.array(self.members).dictionary_encode().indices.to_numpy()
        is_shared = np.bincount(member_ids) > 1
        mask = is_shared[member_ids]
        set_ids = counts_to_parent_indices(self.sizes)[mask]
        member_ids = (np.cumsum(is_shared) - 1)[member_ids[mask]]
        intersection_sizes = np.zeros((len(self.sizes[rows]), len(self.sizes[columns])))
        num_shared = int(is_shared.sum())
        chunk_size = max(_MATRIX_CELLS // len(self.sizes), 1)
        for start in range(0, num_shared, chunk_size):
            in_chunk = (member_ids >= start) & (member_ids < start + chunk_size)
            membership = np.zeros(
                (len(self.sizes), min(chunk_size, num_shared - start)), np.float32
            )
            membership[set_ids[in_chunk], member_ids[in_chunk] - start] = 1
            intersection_sizes += membership[rows] @ membership[columns].T
        return intersection_sizes


def shingle_sets(texts: pa.Array, width: int) -> PackedSets:
    """Hash each text's distinct lowercased ``width``-word shingles. A text with fewer words yields one shingle."""
    members, sizes = zip(
        *(
            _hash_shingles(texts[batch_slice], width)
            for batch_slice in iter_batch_slices(texts)
        )
    )
    return PackedSets(np.concatenate(members), np.concatenate(sizes))


def summarise(texts: pa.Array, width: int) -> pa.Array:
    """Return a ``SUMMARY_TYPE`` struct per text: its shingle set's 128-bit fingerprint, size and MinHash sketch."""
    sets = shingle_sets(texts, width)
    starts = counts_to_offsets(sets.sizes)[:-1]
    hashes32 = sets.members.astype(np.uint32)
    fingerprints = np.column_stack(
        [
            np.add.reduceat(hashes, starts)
            for hashes in (sets.members, mix64(sets.members))
        ]
    )
    sketches = np.column_stack(
        [
            np.minimum.reduceat(hashes32 * multiplier, starts)
            for multiplier in _HASH_MULTIPLIERS
        ]
    )
    return pa.StructArray.from_arrays(
        [
            [row.tobytes() for row in fingerprints],
            sets.sizes,
            [row.tobytes() for row in sketches.astype(np.uint16)],
        ],
        ["fingerprint", "shingles", "sketch"],
    )


def sketch_similarity(sketches: pa.Array, others: pa.Array) -> pa.Array:
    """Estimate the Jaccard similarity of each pair of sketches as the fraction of matching MinHash values."""
    left, right = (
        np.frombuffer(b"".join(column.to_pylist()), np.uint16)
        for column in (sketches, others)
    )
    return pa.array((left == right).reshape(-1, SKETCH_TOKENS).mean(axis=1))


def majority_sets(groups: pa.Array, width: int) -> pa.Array:
    """For each list of texts, return the packed hashes of the shingles that occur in more than half of them."""
    packed = []
    for group in groups:
        members = (
            shingle_sets(group.values, width).members
            if len(group)
            else np.zeros(0, np.uint64)
        )
        hashes, doc_frequencies = np.unique(members, return_counts=True)
        packed.append(hashes[2 * doc_frequencies > len(group)].tobytes())
    return pa.array(packed, pa.binary())


def symmetric_differences(texts: pa.Array, others: pa.Array, width: int) -> pa.Array:
    """Return the packed symmetric difference of each text's shingle set and the corresponding set in ``others``.

    A null set is treated as empty.
    """
    packed = []
    for batch_slice in iter_batch_slices(texts):
        members, sizes = _hash_shingles(texts[batch_slice], width)
        for hashes, other in zip(
            np.split(members, np.cumsum(sizes)[:-1]), others[batch_slice]
        ):
            reference = np.frombuffer(other.as_py() or b"", np.uint64)
            packed.append(
                (
                    np.setxor1d(hashes, reference, assume_unique=True)
                    if len(reference)
                    else hashes
                ).tobytes()
            )
    return pa.array(packed, pa.binary())


def _hash_shingles(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    characters = CharacterBatch.of(texts)
    words = characters.words(characters.kinds != SPACE)
    word_counts = np.bincount(words.owners, minlength=len(texts))
    padded_counts = np.maximum(word_counts, width)
    padded_hashes = np.insert(
        words.hashes, np.repeat(np.cumsum(word_counts), padded_counts - word_counts), 1
    )
    _, hashes = hash_ngrams(
        padded_hashes, counts_to_parent_indices(padded_counts), width
    )

    offsets = counts_to_offsets(padded_counts - width + 1)
    for start, stop in pairwise(offsets.tolist()):
        hashes[start:stop].sort()
    is_first_occurrence = np.concatenate([[True], hashes[1:] != hashes[:-1]])
    is_first_occurrence[offsets[:-1]] = True
    return hashes[is_first_occurrence], np.add.reduceat(
        is_first_occurrence, offsets[:-1], dtype=np.int64
    )
