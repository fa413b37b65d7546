"""Numerical helpers for fitting linear models on a bounded sample."""

from __future__ import annotations

from collections import deque
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

_LBFGS_HISTORY_SIZE = 10


@dataclass(frozen=True)
class SparseBinaryMatrix:
    """A sparse binary matrix in coordinate (COO) format, storing the row and column index of each nonzero entry."""

    rows: np.ndarray
    columns: np.ndarray
    shape: tuple[int, int]

    def row_sums(self, weights: np.ndarray) -> np.ndarray:
        """Return the weighted sum of each row, ``X @ weights``."""
        return np.bincount(self.rows, weights[self.columns], self.shape[0])

    def column_sums(self, values: np.ndarray) -> np.ndarray:
        """Return the weighted sum of each column, ``X.T @ values``."""
        return np.bincount(self.columns, values[self.rows], self.shape[1])


def minimise(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    x0: np.ndarray,
    max_steps: int = 200,
) -> np.ndarray:
    """Minimise a smooth objective using L-BFGS with backtracking line search. It must return ``(value, gradient)``."""
    x, (value, gradient) = x0, objective(x0)
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=_LBFGS_HISTORY_SIZE)
    for _ in range(max_steps):
        step = _descent_direction(gradient, history)
        for _ in range(30):
            next_value, next_gradient = objective(x + step)
            if next_value <= value + 1e-4 * gradient @ step:
                break
            step = step / 2
        else:
            break
        if step @ (grad_diff := next_gradient - gradient) > 1e-12:
            history.append((step, grad_diff))
        converged = value - next_value <= 1e-6 * max(abs(value), 1)
        x = x + step
        value = next_value
        gradient = next_gradient
        if converged:
            break
    return x


def _descent_direction(
    gradient: np.ndarray, history: deque[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    if not history:
        return -gradient / max(np.linalg.norm(gradient), 1)
    direction, alphas = -gradient, []
    for step, grad_diff in reversed(history):
        alphas.append(step @ direction / (step @ grad_diff))
        direction = direction - alphas[-1] * grad_diff
    step, grad_diff = history[-1]
    direction = direction * (step @ grad_diff) / (grad_diff @ grad_diff)
    for (step, grad_diff), alpha in zip(history, reversed(alphas)):
        direction = (
            direction + (alpha - grad_diff @ direction / (step @ grad_diff)) * step
        )
    return direction
