"""Properties of the exact holdout quota arithmetic, over many generated label counts."""

from __future__ import annotations

import math
from fractions import Fraction

from hypothesis import given, settings
from hypothesis import strategies as st

from cohortrisk.operators import split

counts = st.dictionaries(st.integers(0, 5), st.integers(0, 10_000), min_size=1, max_size=6)
fractions = st.sampled_from(["0.2", "0.25", "0.1", "0.5", "0.333"])


@settings(max_examples=300, deadline=None)
@given(counts, fractions)
def test_quota_totals_and_shares(c, f):
    q = split.holdout_quota(c, f)
    n = sum(c.values())
    total = math.ceil(Fraction(f) * n) if n else 0
    assert sum(q.values()) == total
    for k, nk in c.items():
        share = Fraction(total * nk, n) if n else Fraction(0)
        assert math.floor(share) <= q[k] <= math.floor(share) + 1
        assert 0 <= q[k] <= nk


@settings(max_examples=200, deadline=None)
@given(counts)
def test_three_way_sizes_partition_every_stratum(c):
    q_test, q_val, train = split.three_way_sizes(c)
    for k, nk in c.items():
        assert q_test[k] + q_val[k] + train[k] == nk
        assert min(q_test[k], q_val[k], train[k]) >= 0
