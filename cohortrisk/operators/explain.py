"""Which answers raise or lower a predicted probability (Shapley values), exactly, for models on few patterns of codes."""

from __future__ import annotations

from itertools import combinations
from math import factorial

import numpy as np


def effects(p: np.ndarray, weight: np.ndarray) -> tuple[float, np.ndarray]:
    """The mean probability, and for every pattern the effect of each feature.

    ``p`` has an axis per feature and holds the model's probability of every
    pattern; ``weight``, of the same shape, says how often patterns occur. With
    some features known, the expected probability is the mean over all records
    with those features set to the known codes. A feature's effect is what
    learning it changes, averaged over all orders in which features can be
    learned. Mean and effects add up to the pattern's probability.
    """
    n, share = p.ndim, weight / weight.sum()
    axes = range(n)
    expected = {}
    for size in range(n + 1):
        for known in combinations(axes, size):
            others = tuple(a for a in axes if a not in known)
            expected[known] = np.broadcast_to((p * share.sum(axis=known, keepdims=True)).sum(axis=others, keepdims=True), p.shape)
    out = np.zeros((n, *p.shape))
    for known, value in expected.items():
        orders = factorial(len(known)) * factorial(n - len(known) - 1) / factorial(n) if len(known) < n else 0
        for a in axes:
            if a not in known:
                out[a] += orders * (expected[tuple(sorted((*known, a)))] - value)
    return float(expected[()].flat[0]), out
