"""Bit-sliced index arithmetic (Rinfret, O'Neil and O'Neil, 2001) for one block of rows.

A column of non-negative integers is stored as slices, least significant first. A slice is a bitmap with one bit per
row, packed into 64-bit words along the last axis, so each word operation processes 64 rows.
"""

from __future__ import annotations

import numpy as np


def pack_bits(flags: np.ndarray) -> np.ndarray:
    """Pack flags along the last axis into bitmaps."""
    padded = np.zeros((*flags.shape[:-1], -(-flags.shape[-1] // 64) * 64), bool)
    padded[..., : flags.shape[-1]] = flags
    return np.packbits(padded, axis=-1, bitorder="little").view("<u8")


def weighted_sums(slices: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Compute one weighted sum of the attributes per row of ``weights``.

    The input shape is (slice, attribute, word) and the output shape is (slice, weight row, word). A negative weight
    uses the attribute's bitwise complement, which offsets the sum by ``abs(weight) * (2 ** num_bits - 1)``.
    """
    num_bits, num_attrs, num_words = slices.shape
    operands = np.concatenate(
        [slices, ~slices, np.zeros((num_bits, 1, num_words), np.uint64)], axis=1
    )
    magnitudes = np.abs(weights).astype(np.uint64)
    operand_idx = np.arange(num_attrs) + num_attrs * (weights < 0)
    total = np.zeros(
        (
            num_bits + magnitudes.sum(axis=1, dtype=object).max().bit_length(),
            len(weights),
            num_words,
        ),
        np.uint64,
    )
    for shift in range(int(magnitudes.max()).bit_length()):
        is_set = (magnitudes >> shift & 1).astype(bool)
        if not (max_terms := is_set.sum(axis=1).max()):
            continue
        terms = operands[
            :,
            np.sort(np.where(is_set, operand_idx, 2 * num_attrs), axis=1)[
                :, :max_terms
            ].T,
        ]
        while (num_terms := terms.shape[1]) > 1:
            terms = _ripple_carry_add(
                terms[:, : (num_terms + 1) // 2], terms[:, (num_terms + 1) // 2 :]
            )
        remaining_bits = len(total) - shift
        total[shift:] = _ripple_carry_add(total[shift:], terms[:remaining_bits, 0])[
            :remaining_bits
        ]
    return total


def top_k_rows(
    slices: np.ndarray, eligible: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sum and row indices of the top ``k`` eligible rows of each sum, breaking ties by lowest row index."""
    confirmed, undecided = np.zeros_like(eligible), eligible
    for bitmap in slices[::-1]:
        candidates = confirmed | (undecided & bitmap)
        exceeds_k = np.bitwise_count(candidates).sum(axis=1, keepdims=True) > k
        confirmed, undecided = np.where(
            exceeds_k, confirmed, candidates
        ), undecided & np.where(exceeds_k, bitmap, ~bitmap)
    selected, tied = (
        np.unpackbits(mask.view(np.uint8), axis=1, bitorder="little")
        for mask in (confirmed, undecided)
    )
    return np.nonzero(
        selected
        | (tied & (tied.cumsum(axis=1) + selected.sum(axis=1, keepdims=True) <= k))
    )


def decode_values(
    slices: np.ndarray, sum_idx: np.ndarray, row_idx: np.ndarray, dtype: type = np.int64
) -> np.ndarray:
    """Decode the integers at the given sum and row indices. Use the ``object`` dtype for arbitrary precision."""
    bits = (
        slices[:, sum_idx, row_idx // 64] >> (row_idx % 64).astype(np.uint64) & 1
    ).astype(dtype)
    return (bits << np.arange(len(bits)).astype(dtype)[:, None]).sum(axis=0)


def _ripple_carry_add(larger: np.ndarray, smaller: np.ndarray) -> np.ndarray:
    """Add two bit-sliced arrays with ripple carry, treating ``smaller`` as zero-padded along the first two axes."""
    total = np.empty((len(larger) + 1, *larger.shape[1:]), np.uint64)
    total[:-1], total[-1] = larger, 0
    overlap = total[:, : smaller.shape[1]]
    carry = np.zeros_like(overlap[0])
    for bit_pos, bitmap in enumerate(overlap):
        carry_out = bitmap & carry
        bitmap ^= carry
        if bit_pos < len(smaller):
            carry_out |= bitmap & smaller[bit_pos]
            bitmap ^= smaller[bit_pos]
        carry = carry_out
    return total
