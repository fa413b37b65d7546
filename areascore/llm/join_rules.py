"""Similarity join configuration, and the split and run counts derived from it."""

from __future__ import annotations

import math
from dataclasses import dataclass
from itertools import count

import numpy as np

from areascore.llm.shingles import SKETCH_TOKENS

_MAX_TOKENS_PER_SPLIT = 8


@dataclass(frozen=True)
class JoinRules:
    """Match criteria and search parameters for the similarity join.

    ``recall`` is the minimum probability of finding a pair whose similarity is exactly ``threshold``; more similar
    pairs are more likely to be found. Buckets of up to ``bucket_size`` sets are not split, and a task compares two
    blocks of at most ``block_size`` sets at a time.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    recall: float = 0.99
    bucket_size: int = 256
    block_size: int = 1024

    def __post_init__(self) -> None:
        if not (0.1 <= self.threshold <= 1 and 0 < self.recall <= 0.9999):
            raise ValueError(
                "threshold must lie between 0.1 and 1, and recall between 0 and 0.9999"
            )

    @property
    def tokens_per_split(self) -> int:
        """The largest token count (at least 1) on which a pair at the threshold collides with probability >= 0.5."""
        return max(
            [
                1,
                *(
                    num_tokens
                    for num_tokens in range(1, _MAX_TOKENS_PER_SPLIT + 1)
                    if self.threshold**num_tokens >= 0.5
                ),
            ]
        )

    @property
    def branches(self) -> int:
        """The number of branches per bucket needed for a pair at the threshold to collide once in expectation."""
        return math.ceil(self.threshold**-self.tokens_per_split)

    def runs_for(self, depth: int) -> int:
        """Return the number of runs needed for a pair at the threshold to survive ``depth`` splits at target recall."""
        match_counts = np.arange(SKETCH_TOKENS + 1)
        binomial_coeffs = np.array(
            [float(math.comb(SKETCH_TOKENS, num_tokens)) for num_tokens in match_counts]
        )
        match_probs = (
            binomial_coeffs
            * self.threshold**match_counts
            * (1 - self.threshold) ** (SKETCH_TOKENS - match_counts)
        )
        survival_prob = 1.0
        for _ in range(depth):
            survival_prob = (
                1
                - (
                    1
                    - (match_counts / SKETCH_TOKENS) ** self.tokens_per_split
                    * survival_prob
                )
                ** self.branches
            )
        return next(
            runs
            for runs in count(1)
            if 1 - match_probs @ (1 - survival_prob) ** runs >= self.recall
        )
