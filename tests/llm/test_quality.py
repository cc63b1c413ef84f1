"""Text statistics and the factorisation machine against plain restatements, on made-up texts."""

from __future__ import annotations

import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa

from cohortrisk.llm import quality_rules, quality_score
from cohortrisk.llm.textscan import Scan

WORD = re.compile("[^\x20\x09-\x0d]+")


def plain_statistics(text: str | None) -> tuple[int, ...]:
    text = text or ""
    words = WORD.findall(text)
    lines = [x for x in text.split("\n") if WORD.search(x)]
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    times = Counter(windows)
    repeated = {i + k for i, x in enumerate(windows) if times[x] > 1 for k in range(3)}
    return len(words), sum(map(len, words)), len(re.findall("[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated)


def test_statistics_equal_plain_counts():
    rng = random.Random(11)
    signs = ["a", "b", "é", "漢", " ", " ", "😀", "#", "<", " ", " ", " ", "\n", "\n", "\r", "\t", "\x0b", "\x1c", "\x85"]
    texts = [None, "", "\n", "a", "a\na", "a \na", "a a a a", *("".join(rng.choices(signs, k=rng.randint(0, 60))) for _ in range(3_000))]
    scan = Scan(pa.array(texts))
    found = quality_rules.statistics(scan, scan.words())
    assert list(zip(*(found[x].tolist() for x in quality_rules.STATISTICS))) == [plain_statistics(t) for t in texts]


def test_factorisation_equals_the_sum_over_pairs():
    rng = np.random.default_rng(12)
    model = {"weight": rng.normal(size=quality_score.SIZE), "factors": rng.normal(size=(quality_score.FACTORS, quality_score.SIZE))}
    texts = pa.array([None, "", "one", "one two two # three\nfour", "A b C d. E f!"])
    row, feature, value = entries = quality_score.features(texts)
    found, _ = quality_score.margins(entries, model, len(texts))
    for i, margin in enumerate(found):
        own = [(f, v) for r, f, v in zip(row, feature, value) if r == i]
        want = sum(v * model["weight"][f] for f, v in own)
        want += sum(v * w * (model["factors"][:, f] @ model["factors"][:, g]) for (f, v), (g, w) in combinations(own, 2))
        assert np.isclose(margin, want)
