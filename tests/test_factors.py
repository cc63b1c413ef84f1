"""Odds ratios, shared information and level changes against brute force on small made-up counts."""

from __future__ import annotations

import itertools
import math
import random
from fractions import Fraction

import numpy as np
import pytest

from cohortrisk.operators import explain, factors
from cohortrisk.operators.waves import level_changes
from cohortrisk.plans import factors as plans
from cohortrisk.spec import FEATURES


def made_up(rng, copies=False):
    out = []
    for codes in itertools.product((0, 1), (0, 1), (0, 1, 2)):
        n = rng.randint(5, 60)
        p = 1 / (1 + math.exp(2 - 1.5 * codes[0] - 0.7 * codes[2]))
        out.append(((*codes, codes[0]) if copies else (*codes, 1), n, sum(rng.random() < p for _ in range(n))))
    return out


def test_odds_ratio_of_one_feature_is_the_ratio_of_odds():
    (ratio, low, high), = factors.odds_ratios([((0,), 100, 20), ((1,), 50, 25)])
    error = math.sqrt(1 / 20 + 1 / 80 + 1 / 25 + 1 / 25)
    assert (ratio, low, high) == pytest.approx((4, 4 * math.exp(-1.96 * error), 4 * math.exp(1.96 * error)))


def test_odds_ratios_maximise_the_likelihood():
    counts = made_up(random.Random(1))
    found = factors.odds_ratios(counts)
    assert found[3] is None
    slopes = np.log([f[0] for f in found[:3]])

    def best(b):  # the likelihood with the best intercept, found by a plain search
        value = lambda a: sum(y * (a + np.dot(b, c[:3])) - n * np.logaddexp(0, a + np.dot(b, c[:3])) for c, n, y in counts)
        return max(map(value, np.linspace(-4, 0, 2_001)))

    top = best(slopes)
    for i in range(3):
        for change in (-0.05, 0.05):
            assert best(slopes + change * np.eye(3)[i]) < top
    doubled = factors.odds_ratios([(c, 2 * n, 2 * y) for c, n, y in counts])
    assert [f[0] for f in doubled[:3]] == pytest.approx([f[0] for f in found[:3]])
    assert factors.odds_ratios([]) == [] and factors.odds_ratios([((0, 1), 5, 5), ((1, 1), 5, 5)]) == [None, None]


def test_information_of_copies_and_sums():
    counts = made_up(random.Random(2), copies=True)
    found = factors.rank_by_information(counts, ["a", "noise", "level", "copy"])
    by_name = {f[0]: f for f in found}
    assert found[0][0] == "level" or found[0][0] == "a"
    assert by_name["copy"][2:] == (0.0, 0, False) and by_name["a"][4] and by_name["level"][4]
    total, positives = sum(n for _, n, _ in counts), sum(y for *_, y in counts)
    entropy = lambda n, y: sum(-k * math.log2(k / n) for k in (y, n - y) if k)
    joint = (entropy(total, positives) - sum(entropy(n, y) for _, n, y in counts)) / total
    assert sum(f[2] for f in found) == pytest.approx(joint, abs=1e-10)


@pytest.mark.parametrize(("df", "point"), [(1, 6.634897), (2, 9.210340), (3, 11.344867), (10, 23.209251), (57, 84.733)])
def test_chi_square_tail_at_the_99_percent_points(df, point):
    assert factors.chi_square_tail(point, df) == pytest.approx(0.01, rel=1e-3)
    assert factors.chi_square_tail(1e6, df) == 0 and factors.chi_square_tail(0, df) == 1


def test_level_changes_equal_a_search_over_all_cuts():
    rng = random.Random(3)
    for _ in range(60):
        values = [rng.randint(0, 3) * rng.choice((1, 1, 4)) for _ in range(rng.randint(1, 9))]
        penalty = rng.choice((0, 0.05, 0.2, 0.5))

        def spread(part):
            return sum(x * x for x in part) - Fraction(sum(part) ** 2, len(part))

        options = []
        for k in range(len(values)):
            for cuts in itertools.combinations(range(1, len(values)), k):
                edges = (0, *cuts, len(values))
                parts = list(itertools.pairwise(edges))
                options.append((sum(spread(values[a:b]) for a, b in parts) + Fraction(str(penalty)) * spread(values) * len(parts), len(parts), edges[:-1], parts))
        assert level_changes(values, penalty) == min(options)[3]


def test_planted_waves_are_found_and_a_flat_series_has_none():
    rng = random.Random(4)
    series = [level + rng.randint(-3, 3) for level, days in ((10, 90), (60, 50), (15, 110), (90, 50)) for _ in range(days)]
    assert level_changes(series, 0.05) == [(0, 90), (90, 140), (140, 250), (250, 300)]
    assert level_changes([7] * 300, 0.05) == [(0, 300)] and level_changes([], 0.05) == []


def test_queries_on_records(spark, sf001):
    odds = {r.feature: r for r in plans.risk_factor_odds(spark, sf001).collect()}
    assert list(odds) == list(FEATURES) and all(r.ci_low < r.odds_ratio < r.ci_high for r in odds.values())
    assert odds["Known_contact"].ci_low > 1
    chosen = plans.feature_choice(spark, sf001).collect()
    assert [r.step for r in chosen] == list(range(1, 9)) and chosen[0].keep and sorted(r.feature for r in chosen) == sorted(FEATURES)


def test_effects_equal_the_mean_over_all_orders():
    rng = np.random.default_rng(5)
    p, weight = rng.random((2, 2, 3)), rng.integers(0, 9, (2, 2, 3)).astype(float)
    base, effects = explain.effects(p, weight)

    def value(pattern, known):
        codes = lambda z: tuple(pattern[i] if i in known else z[i] for i in range(3))
        return sum(weight[z] * p[codes(z)] for z in np.ndindex(p.shape)) / weight.sum()

    for pattern in np.ndindex(p.shape):
        want = np.zeros(3)
        for order in itertools.permutations(range(3)):
            for i, feature in enumerate(order):
                want[feature] += (value(pattern, order[: i + 1]) - value(pattern, order[:i])) / 6
        assert effects[(slice(None), *pattern)] == pytest.approx(want)
        assert base + want.sum() == pytest.approx(p[pattern])


def test_explanations_add_up(spark, sf001):
    found = plans.request_explanations(spark, sf001).toPandas()
    assert len(found) == spark.read.parquet(f"{sf001}/symptom_requests.parquet").count()
    assert np.allclose(found["base"] + found[list(FEATURES)].sum(axis=1), found["p_positive"], atol=1e-9) and found["base"].nunique() == 1
