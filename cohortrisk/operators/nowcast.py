"""How many results of recent days are still to come, from how late earlier ones came."""

from __future__ import annotations

import numpy as np


def expected_totals(counts: np.ndarray, as_of: int) -> tuple[np.ndarray, np.ndarray]:
    """Known and expected totals of each day up to ``as_of``.

    ``counts[t, d]`` are the results of day ``t`` that came ``d`` days later;
    those with ``t + d > as_of`` are not known yet. The growth from delay d - 1
    to d is taken from all days old enough to show it, and each day's known
    total grows by the delays it has still before it (chain ladder).
    """
    days, delays = np.indices(counts.shape)
    known = np.where(days + delays <= as_of, counts, 0)
    reached = known.cumsum(1)
    growth = np.ones(counts.shape[1] + 1)
    for d in range(1, counts.shape[1]):
        old = reached[: max(0, as_of - d + 1)]
        if old[:, d - 1].sum():
            growth[d] = old[:, d].sum() / old[:, d - 1].sum()
    still = np.cumprod(growth[::-1])[::-1]  # growth of this delay and all later ones
    first_open = np.clip(as_of - np.arange(len(counts)) + 1, 0, counts.shape[1])
    total = known.sum(1)
    return total, total * still[first_open]
