"""Cutting-stock solver for a histogram of lengths, using column generation (Gilmore and Gomory, 1961).

A pattern specifies how many pieces of each length are packed into one sequence. The problem has one constraint per
distinct length, so its size depends on the sequence capacity rather than the number of pieces.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping
from typing import NamedTuple

import numpy as np

logger = logging.getLogger(__name__)

_EPSILON = 1e-7
_PIVOTS_PER_PRICING = 40


class Pattern(NamedTuple):
    """The piece counts by length for one sequence, and the number of sequences that use this pattern."""

    pieces: dict[int, int]
    sequences: int


def solve_cutting_stock(
    histogram: Mapping[int, int],
    capacity: int,
    tolerance: float = 0.001,
    max_pricings: int = 500,
) -> list[Pattern]:
    """Return patterns that cover a histogram of lengths exactly, approximately minimising the number of sequences.

    The LP relaxation is solved to within ``tolerance``, or one sequence, of a proven lower bound. If that takes more
    than ``max_pricings`` pricing rounds, the remaining gap is logged. Pattern counts are rounded down, then up where
    demand remains, and any residual demand is packed by best fit.
    """
    if not histogram:
        return []
    lengths, remaining = (
        np.array(column) for column in zip(*sorted(histogram.items()))
    )
    if lengths[0] < 1 or lengths[-1] > capacity:
        raise ValueError(f"Lengths must lie between 1 and {capacity}")
    patterns, usage = _solve_relaxation(
        lengths, remaining, capacity, tolerance, max_pricings
    )

    rounded_usage = np.zeros(len(usage), np.int64)
    for target in (np.floor(usage), np.ceil(usage - 0.01)):
        for row in np.argsort(np.floor(usage) - usage, kind="stable"):
            nonzero = np.flatnonzero(patterns[row])
            increment = max(
                0,
                min(
                    int(target[row]) - rounded_usage[row],
                    (remaining[nonzero] // patterns[row, nonzero]).min(),
                ),
            )
            rounded_usage[row] += increment
            remaining -= increment * patterns[row]
    solution = [*zip(patterns, rounded_usage), *_best_fit(lengths, remaining, capacity)]
    return [
        Pattern(
            {int(lengths[i]): int(counts[i]) for i in np.flatnonzero(counts)},
            int(num_sequences),
        )
        for counts, num_sequences in solution
        if num_sequences
    ]


def _solve_relaxation(
    lengths: np.ndarray,
    demand: np.ndarray,
    capacity: int,
    tolerance: float,
    max_pricings: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Run the revised simplex method from a best-fit basis and return the basic patterns and their fractional usage."""
    # Perturb the demand so that each best-fit pattern exhausts exactly one length and the pivots do not cycle.
    perturbed_demand = demand + np.random.default_rng(0).uniform(
        1e-4, 1e-3, len(demand)
    )
    patterns, usage = (
        np.array(column)
        for column in zip(*_best_fit(lengths, perturbed_demand, capacity))
    )
    basis_inverse = np.linalg.inv(patterns.T)
    lower_bound = lengths @ perturbed_demand / capacity
    for _ in range(max_pricings):
        prices = basis_inverse.sum(axis=0)
        columns = _price_columns(lengths, prices, capacity)
        lower_bound = max(lower_bound, usage.sum() / (columns @ prices).max())
        if usage.sum() - lower_bound <= max(1.0, tolerance * lower_bound):
            break
        for _ in range(_PIVOTS_PER_PRICING):
            values = columns @ prices
            entering = columns[values.argmax()]
            if values.max() <= 1 + _EPSILON:
                break
            nonzero = np.flatnonzero(entering)
            direction = basis_inverse[:, nonzero] @ entering[nonzero]
            blocking = np.flatnonzero(direction > _EPSILON)
            leaving = blocking[(usage[blocking] / direction[blocking]).argmin()]
            step = usage[leaving] / direction[leaving]
            pivot_row = basis_inverse[leaving] / direction[leaving]
            affected_rows = np.flatnonzero(np.abs(direction) > 1e-12)
            basis_inverse[affected_rows] -= direction[affected_rows, None] * pivot_row
            usage = (usage - step * direction).clip(min=0)
            prices += (1 - values.max()) * pivot_row
            basis_inverse[leaving], usage[leaving], patterns[leaving] = (
                pivot_row,
                step,
                entering,
            )
    else:
        logger.warning(
            "After %d pricings the plan is %.0f sequences above its bound",
            max_pricings,
            usage.sum() - lower_bound,
        )
    return patterns, usage


def _price_columns(
    lengths: np.ndarray, prices: np.ndarray, capacity: int
) -> np.ndarray:
    """Return the highest-value pattern containing each length, using one shared unbounded knapsack table."""
    best_value = np.zeros(capacity + 1)
    last_piece = np.full(capacity + 1, -1)
    for space, num_fitting in enumerate(
        np.searchsorted(lengths, np.arange(capacity + 1), side="right")
    ):
        if num_fitting:
            values = best_value[space - lengths[:num_fitting]] + prices[:num_fitting]
            if values[best_idx := values.argmax()] > 0:
                best_value[space], last_piece[space] = values[best_idx], best_idx
    columns = np.eye(len(lengths))
    free_space = capacity - lengths
    while len(rows := np.flatnonzero(last_piece[free_space] >= 0)):
        pieces = last_piece[free_space[rows]]
        columns[rows, pieces] += 1
        free_space[rows] -= lengths[pieces]
    return columns


def _best_fit(
    lengths: np.ndarray, demand: np.ndarray, capacity: int
) -> list[tuple[np.ndarray, float]]:
    """Greedily build patterns from the longest pieces that fit. Integer demand yields integer sequence counts."""
    remaining = demand.copy()
    is_integral = np.issubdtype(demand.dtype, np.integer)
    patterns = []
    while len(candidates := np.flatnonzero(remaining)):
        counts = np.zeros(len(lengths), np.int64)
        free_space = capacity
        while len(candidates := candidates[lengths[candidates] <= free_space]):
            longest = candidates[-1]
            candidates = candidates[:-1]
            counts[longest] = min(
                free_space // lengths[longest],
                remaining[longest] if is_integral else capacity,
            )
            free_space -= counts[longest] * lengths[longest]
        nonzero = np.flatnonzero(counts)
        max_usage = (
            remaining[nonzero] // counts[nonzero]
            if is_integral
            else remaining[nonzero] / counts[nonzero]
        )
        remaining[nonzero] -= max_usage.min() * counts[nonzero]
        if not is_integral:
            remaining[nonzero] = remaining[nonzero].clip(min=_EPSILON)
            remaining[nonzero[max_usage.argmin()]] = 0
        patterns.append((counts, max_usage.min()))
    return patterns
