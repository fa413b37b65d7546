"""Decision trees that are fitted on a bounded sample and then applied as SQL expressions."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

_MAX_SPLIT_CANDIDATES = 128
_MIN_GAIN = 1e-9


@dataclass(frozen=True)
class SplitNode:
    """An internal node. Rows whose feature is at most the threshold go to ``low``. Leaves are plain floats."""

    feature: int
    threshold: float
    low: SplitNode | float
    high: SplitNode | float


def to_sql(tree: SplitNode | float, features: Sequence[str]) -> str:
    """Render a tree as a SQL expression, given the SQL expression for each feature."""
    if not isinstance(tree, SplitNode):
        return f"{tree!r}D"
    low = to_sql(tree.low, features)
    high = to_sql(tree.high, features)
    return f"IF({features[tree.feature]} <= {tree.threshold!r}D, {low}, {high})"


def fit_tree(
    features: np.ndarray, labels: np.ndarray, depth: int, min_leaf: int
) -> SplitNode | float:
    """Fit a classification tree using Gini impurity. Each leaf holds its fraction of positive labels."""
    return _TreeBuilder(features, min_leaf, ridge=1e-12).grow(
        labels, np.ones(len(labels)), depth
    )[0]


def fit_boosted_trees(
    features: np.ndarray,
    labels: np.ndarray,
    weights: np.ndarray,
    rounds: int,
    depth: int,
    learning_rate: float,
) -> list[SplitNode | float]:
    """Fit trees that sum to the log-odds of a positive label, using Newton boosting on the weighted logistic loss."""
    prior = float(np.log((weights @ labels + 0.5) / (weights @ (1 - labels) + 0.5)))
    trees = [prior]
    margins = np.full(len(labels), prior)
    builder = _TreeBuilder(features, min_leaf=1, ridge=1.0)
    for _ in range(rounds):
        probs = 1 / (1 + np.exp(-margins))
        tree, updates = builder.grow(
            learning_rate * weights * (labels - probs),
            weights * probs * (1 - probs),
            depth,
        )
        trees.append(tree)
        margins += updates
    return trees


class _TreeBuilder:
    """Builds trees on features that are binned once. A leaf's value is its target sum divided by its weight sum."""

    def __init__(self, features: np.ndarray, min_leaf: int, ridge: float) -> None:
        self._cuts = [_cuts(column) for column in features.T]
        self._bins = [
            np.searchsorted(cuts, column)
            for cuts, column in zip(self._cuts, features.T)
        ]
        self._min_leaf, self._ridge = min_leaf, ridge

    def grow(
        self, targets: np.ndarray, weights: np.ndarray, depth: int
    ) -> tuple[SplitNode | float, np.ndarray]:
        """Return a fitted tree and its prediction for every row."""
        preds = np.zeros(len(targets))

        def build_node(rows: np.ndarray, depth_left: int) -> SplitNode | float:
            split = (
                self._best_split(rows, targets[rows], weights[rows])
                if depth_left
                else None
            )
            if split is None:
                # Clip the leaf value so that a rare class, whose weights start out tiny, does not overshoot.
                preds[rows] = value = float(
                    np.clip(
                        targets[rows].sum() / (weights[rows].sum() + self._ridge), -2, 2
                    )
                )
                return value
            feature, bin_idx = split
            is_low = self._bins[feature][rows] <= bin_idx
            threshold = float(self._cuts[feature][bin_idx])
            return SplitNode(
                feature,
                threshold,
                build_node(rows[is_low], depth_left - 1),
                build_node(rows[~is_low], depth_left - 1),
            )

        return build_node(np.arange(len(targets)), depth), preds

    def _best_split(
        self, rows: np.ndarray, targets: np.ndarray, weights: np.ndarray
    ) -> tuple[int, int] | None:
        def score(target: np.ndarray, weight: np.ndarray) -> np.ndarray:
            return target**2 / (weight + self._ridge)

        best_split = None
        best_score = score(targets.sum(), weights.sum()) + _MIN_GAIN
        for feature, bins in enumerate(self._bins):
            count, target, weight = (
                np.bincount(bins[rows], stat, 1).cumsum()
                for stat in (None, targets, weights)
            )
            scores = score(target, weight) + score(
                target[-1] - target, weight[-1] - weight
            )
            scores[np.minimum(count, len(rows) - count) < self._min_leaf] = 0
            if scores.max() > best_score:
                best_split = (feature, int(scores.argmax()))
                best_score = scores.max() + _MIN_GAIN
        return best_split


def _cuts(column: np.ndarray) -> np.ndarray:
    values = np.unique(column)
    if len(values) > _MAX_SPLIT_CANDIDATES:
        values = np.unique(
            np.quantile(
                column, np.linspace(0, 1, _MAX_SPLIT_CANDIDATES), method="nearest"
            )
        )
    return (values[:-1] + values[1:]) / 2
