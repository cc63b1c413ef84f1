"""What each feature says about the outcome, given the others.

Records with coded features have few distinct patterns (384 with eight
features), so one aggregate turns any number of rows into a table that fits in
a message. Adjusted odds ratios and shared information are then exact sums over
that table.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from typing import Sequence

import numpy as np
from pyspark.sql import DataFrame

from cohortrisk.operators.summary import pattern_positivity
from cohortrisk.spec import FEATURES, LABEL

Patterns = list[tuple[tuple[int, ...], int, int]]  # codes, rows, positives


def patterns(encoded: DataFrame, features: Sequence[str] = FEATURES, label: str = LABEL) -> Patterns:
    """Rows and positives of every distinct pattern of codes, in order; their number is bounded by the code ranges."""
    found = pattern_positivity(encoded, features, label).collect()
    return sorted((tuple(r[f] for f in features), r.rows, r.positives) for r in found)


def odds_ratios(counts: Patterns, z: float = 1.96) -> list[tuple[float, float, float] | None]:
    """For each feature its odds ratio, adjusted for all others, with the ends of its confidence interval.

    The coefficients of a logistic regression without penalty, found by
    Newton's method; standard errors come from the inverse information matrix.
    None for a feature with a single code, and for all where only one outcome
    occurs. Where features repeat or separate the outcomes no finite maximum is
    unique, and the values say little.
    """
    n_features = len(counts[0][0]) if counts else 0
    codes = np.array([c for c, _, _ in counts], float).reshape(len(counts), n_features)
    rows, positives = (np.array([x[i] for x in counts], float) for i in (1, 2))
    varied = np.flatnonzero(np.ptp(codes, axis=0) > 0) if len(counts) else []
    out: list[tuple[float, float, float] | None] = [None] * n_features
    if not len(varied) or not 0 < positives.sum() < rows.sum():
        return out
    x = np.column_stack([np.ones(len(rows)), codes[:, varied]])

    def likelihood(b: np.ndarray) -> float:
        return float(positives @ (x @ b) - rows @ np.logaddexp(0, x @ b))

    b = np.zeros(x.shape[1])
    b[0] = math.log(positives.sum() / (rows.sum() - positives.sum()))
    for _ in range(100):
        p = 1 / (1 + np.exp(-np.clip(x @ b, -700, 700)))
        information = (x * (rows * p * (1 - p))[:, None]).T @ x
        step, now = np.linalg.pinv(information) @ (x.T @ (positives - rows * p)), likelihood(b)
        while likelihood(b + step) < now - 1e-12 * abs(now) and np.abs(step).max() > 1e-12:
            step /= 2
        b = b + step
        if np.abs(step).max() < 1e-12:
            break
    error = np.sqrt(np.maximum(np.diag(np.linalg.pinv(information)), 0))
    with np.errstate(over="ignore"):
        for i, own, e in zip(varied, b[1:], error[1:]):
            out[i] = tuple(float(v) for v in np.exp([own, own - z * e, own + z * e]))
    return out


def _information(groups: dict[tuple, Counter], total: int) -> float:
    """Entropy in bits of what the counters count, given their keys."""
    return math.fsum(-n / total * math.log2(n / own.total()) for own in groups.values() for n in own.values() if n)


def chi_square_tail(x: float, df: int) -> float:
    """Probability that a chi-square variable of ``df`` degrees of freedom exceeds ``x``."""
    if x <= 0:
        return 1.0
    half, odd = x / 2, df % 2
    terms = (math.exp((k + odd / 2) * math.log(half) - half - math.lgamma(k + odd / 2 + 1)) for k in range((df - odd) // 2))
    return min(1.0, math.fsum(terms) + (math.erfc(math.sqrt(half)) if odd else 0.0))


def rank_by_information(counts: Patterns, features: Sequence[str], level: float = 0.01) -> list[tuple[str, int, float, int, bool]]:
    """Features in the order in which each adds most to what those before it tell of the outcome.

    Each has its name, step, gain (mutual information with the outcome in bits,
    given the joint codes of all features taken before), degrees of freedom and
    whether so large a gain would be chance in less than ``level`` of all cases.
    A copy of a feature taken before gains nothing. Ties go by name.
    """
    total, taken, out = sum(n for _, n, _ in counts), [], []

    def outcomes(columns: list[int]) -> dict[tuple, Counter]:
        groups: dict[tuple, Counter] = defaultdict(Counter)
        for codes, n, positives in counts:
            groups[tuple(codes[c] for c in columns)].update({1: positives, 0: n - positives})
        return groups

    while len(taken) < len(features):
        known, options = outcomes(taken), []
        for c, name in enumerate(features):
            if c not in taken:
                gain = round(_information(known, total) - _information(outcomes([*taken, c]), total), 12) + 0.0 if total else 0.0
                options.append((-max(gain, 0.0), name, c))
        gain, name, c = min(options)
        levels = defaultdict(set)
        for codes, *_ in counts:
            levels[tuple(codes[i] for i in taken)].add(codes[c])
        df = sum((len(levels[k]) - 1) * (sum(n > 0 for n in own.values()) - 1) for k, own in known.items())
        keep = df > 0 and chi_square_tail(2 * math.log(2) * total * -gain, df) < level
        taken.append(c)
        out.append((name, len(taken), -gain, df, keep))
    return out
