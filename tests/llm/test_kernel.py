"""The subsequence kernel between words against a plain restatement."""

from __future__ import annotations

from collections import defaultdict
from itertools import combinations

import numpy as np
import pyarrow as pa

from cohortrisk.llm import toxicity


def plain_vector(word: str) -> dict[str, float]:
    """Weight of each subsequence of three characters, divided by the length of a vector of different ones."""
    found, square = defaultdict(float), 1e-9
    for i, j, k in combinations(range(len(word)), 3):
        if k - i < toxicity.SPAN:
            weight = toxicity.DECAY ** (k - i)
            found[word[i] + word[j] + word[k]] += weight
            square += weight**2
    return {x: w / square**0.5 for x, w in found.items()}


def test_folded_weights_equal_a_sum_of_kernels():
    words = ["banana", "bandana", "ba", "cab", "abcdefghijk", "band"]
    units = toxicity.Units(pa.array(words))
    share = np.random.default_rng(13).normal(size=len(words))
    # One weight per subsequence: the sum of all words' vectors, each times its share.
    table = np.zeros(toxicity.N_CODES**3)
    vectors = [plain_vector(w) for w in words]
    for vector, part in zip(vectors, share):
        for (a, b, c), weight in vector.items():
            i, j, k = (ord(x) - 96 for x in (a, b, c))
            table[(i * toxicity.N_CODES + j) * toxicity.N_CODES + k] += part * weight
    found = toxicity.margins(units.codes, units.size, table)[units.unit]
    want = [sum(part * sum(w * other.get(x, 0) for x, w in own.items()) for part, other in zip(share, vectors)) for own in vectors]
    assert np.allclose(found, want, atol=1e-6)


def test_inserted_characters_keep_words_alike():
    own, gapped, other = (plain_vector(x) for x in ("banana", "banxana", "window"))
    alike = [sum(w * x.get(s, 0) for s, w in own.items()) for x in (gapped, other)]
    assert alike[0] > 0.5 > alike[1]
    spaced = toxicity.Units(pa.array(["b a n a n a", "ban.ana", "banana"]))
    assert len({tuple(c) for c in spaced.codes}) == 1
