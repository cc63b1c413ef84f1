"""Quality score: a factorisation machine over hashed words, structure statistics and text length.

Besides a weight, each feature has a short vector; the product of two
features' vectors weighs their joint presence, so a word can count for more in
a text of many symbols, say. All pairs together cost no more than the features
themselves: half of (the squared sum less the sum of squares) of value times
vector, summed over the vectors' entries.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf

from .learning import Adam, Weights, calibrate, fit, sigmoid
from .quality_rules import statistics
from .textscan import Scan, runs

#: Hash buckets for words; further features follow them.
BUCKETS = 1 << 15
FACTORS = 8
#: Labelled documents the machine is fitted on, at most.
MAX_ROWS = 4_000
STEPS, RATE = 150, 0.05

#: Byte classes whose share of a text's bytes is a feature: upper case, digits, punctuation, other ASCII symbols, line ends, white space.
CLASSES = [np.isin(np.arange(256), list(x)) for x in (b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b".,;:!?'\"()", b"#*$%&|<>{}[]=_~^@\\/+", b"\n", b" \t")]


def features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text number, feature and value of every entry of the texts' feature vectors.

    Words weigh by the square root of their share of the text, so that a
    vector's length does not depend on the text's. The rest are the byte-class
    shares, mean word length, the shares of repeated lines and windows, of
    distinct words, and the logarithm of the length.
    """
    scan = Scan(texts)
    words, rows = scan.words(), scan.rows
    counts = statistics(scan, words)
    entry, times = np.unique(scan.row * BUCKETS + (words % np.uint64(BUCKETS)).astype(np.int64), return_counts=True)
    row, n = entry // BUCKETS, np.maximum(counts["n_words"], 1)
    size = np.maximum(np.diff(scan.offsets), 1)
    shares = [np.diff(np.concatenate([[0], np.cumsum(x[scan.data])])[scan.offsets]) / size for x in CLASSES]
    dense = [
        *(np.sqrt(x) for x in shares), counts["word_chars"] / n / 10, counts["n_dup_lines"] / n * 5, counts["n_repeat_words"] / n,
        np.bincount(row, minlength=rows) / n, np.log1p(np.diff(scan.offsets)) / 10, (counts["n_words"] == 0).astype(float),
    ]
    every = np.arange(rows)
    return (
        np.concatenate([row, *[every] * len(dense)]),
        np.concatenate([entry % BUCKETS, *(np.full(rows, BUCKETS + i) for i in range(len(dense)))]),
        np.concatenate([np.sqrt(times / n[row]), *dense]),
    )


SIZE = BUCKETS + len(CLASSES) + 6


def margins(entries: tuple[np.ndarray, np.ndarray, np.ndarray], model: Weights, rows: int) -> tuple[np.ndarray, list[np.ndarray]]:
    """The machine's output for each text, and the sums of value times vector that its gradient needs."""
    row, feature, value = entries
    out, sums = np.bincount(row, value * model["weight"][feature], rows), []
    for factor in model["factors"]:
        part = value * factor[feature]
        sums.append(np.bincount(row, part, rows))
        out += (sums[-1] ** 2 - np.bincount(row, part * part, rows)) / 2
    return out, sums


def train(texts: pa.Array, y: np.ndarray) -> Weights:
    """Fit the machine on four fifths of the texts and its calibration on the rest."""
    fifth = np.arange(len(y)) % 5 == 4
    parts = [(r + i, f, v) for i in range(0, len(y), 200) for r, f, v in [features(texts[i : i + 200])]]
    row, feature, value = entries = tuple(np.concatenate(x) for x in zip(*parts))
    start = np.random.default_rng(9).normal(0, 0.01, (FACTORS, SIZE))
    model = {"weight": np.zeros(SIZE), "factors": start, "shift": np.zeros(1)}
    adam = Adam(model, RATE)
    for _ in range(STEPS):
        z, sums = margins(entries, model, len(y))
        error = np.where(fifth, 0, sigmoid(z + model["shift"]) - y) / max(1, (~fifth).sum())
        pull = error[row] * value
        own = np.bincount(feature, pull * value, SIZE)
        slopes = [np.bincount(feature, pull * s[row], SIZE) - own * v + 1e-5 * v for s, v in zip(sums, model["factors"])]
        adam.step({"weight": np.bincount(feature, pull, SIZE) + 1e-5 * model["weight"], "factors": np.array(slopes), "shift": np.array([error.sum()])})
    check = fifth if len(np.unique(y[fifth])) == 2 else np.ones(len(y), bool)
    return {"weight": model["weight"], "factors": model["factors"], "platt": calibrate(margins(entries, model, len(y))[0][check], y[check])}


def fit_model(docs: DataFrame, labels: DataFrame, max_rows: int = MAX_ROWS) -> Weights:
    """Fit the machine on at most ``max_rows`` rows of ``labels`` (``doc_id``, ``quality``).

    Without any labelled document every text is good with probability 0.5.
    """
    neutral = {"weight": np.zeros(SIZE), "factors": np.zeros((FACTORS, SIZE)), "platt": np.zeros(2)}
    return fit(docs, labels, "quality", train, neutral, max_rows)


def score(text: Column | str, model: Weights) -> Column:
    """The probability, from 0 to 1, that a text is good. A null text counts as empty."""
    slope, shift = model["platt"]

    @arrow_udf("double")
    def judge(texts: pa.Array) -> pa.Array:
        found = [margins(features(x), model, len(x))[0] for x in runs(texts)]
        return pa.array(sigmoid(slope * np.concatenate(found) + shift))

    return judge(text)
