"""Quality rules: fixed text statistics, and a calibrated n-gram model held to a fixed threshold.

The model is a logistic regression on hashed word 1- and 2-grams and hashed
runs of four bytes. A text's margin is the mean weight of its word grams plus
the mean weight of its character grams, so it does not depend on length.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf

from .learning import Adam, Weights, calibrate, fit, sigmoid
from .textscan import SPACE, Scan, mix, runs

#: Hash buckets of each kind of gram.
BUCKETS = 1 << 16
#: Labelled documents the model is fitted on, at most.
MAX_ROWS = 3_000
STEPS, RATE = 120, 0.5
#: Texts whose grams are handled together while fitting; their numbers fit in a byte.
PART_ROWS = 200

#: A text fails at once with fewer words than this, or with a larger share of its words in repeated 3-word windows.
MIN_WORDS, MAX_REPEAT_PERCENT = 50, 50
#: A text is kept when it is good with at least this probability.
MIN_PROBABILITY = 0.5

SYMBOLS = np.zeros(256, bool)
SYMBOLS[list(b"#*$%&|<>")] = True

STATISTICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
RESULT = f"struct<{', '.join(f'{x}: long' for x in STATISTICS)}, base_failed: boolean, probability: double, kept: boolean>"


def statistics(scan: Scan, words: np.ndarray) -> dict[str, np.ndarray]:
    """Counts for each text: words, code points in words, symbols, lines that repeat an earlier one, words in repeated 3-word windows."""
    data, offsets, rows = scan.data, scan.offsets, scan.rows

    def per_text(flags: np.ndarray) -> np.ndarray:
        return np.diff(np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])[offsets])

    breaks = np.flatnonzero(data == 0x0A)
    start, end = np.sort(np.concatenate([offsets[:-1], breaks + 1])), np.sort(np.concatenate([breaks, offsets[1:]]))
    words_before = np.searchsorted(scan.start, np.stack([start, end]))
    full = words_before[1] > words_before[0]
    start, end = start[full], end[full]
    line_row = np.searchsorted(offsets, start, "right") - 1
    distinct = np.unique(mix(scan.hashes(start, end) + line_row.astype(np.uint64)), return_index=True)[1]
    lines = np.bincount(line_row, minlength=rows) - np.bincount(line_row[distinct], minlength=rows)

    windows, row = scan.grams(words, 3)
    _, back, times = np.unique(mix(windows + row.astype(np.uint64)), return_inverse=True, return_counts=True)
    whole = np.flatnonzero(scan.row[:-2] == scan.row[2:]) if len(words) > 2 else np.zeros(0, np.int64)
    again, covered = whole[times[back] > 1], np.zeros(len(words), bool)
    for i in range(3):
        covered[again + i] = True
    return {
        "n_words": scan.n_words,
        "word_chars": per_text(~SPACE[data] & ((data & 0xC0) != 0x80)),
        "n_symbols": per_text(SYMBOLS[data]),
        "n_dup_lines": lines,
        "n_repeat_words": np.bincount(scan.row[covered], minlength=rows),
    }


def _grams(scan: Scan, words: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """Buckets and text numbers of the word grams and of the character grams."""
    pairs, pair_row = scan.grams(words, 2)
    word = np.concatenate([words, pairs]) % np.uint64(BUCKETS), np.concatenate([scan.row, pair_row])
    at = np.arange(max(0, len(scan.data) - 3))
    row = np.repeat(np.arange(scan.rows), np.diff(scan.offsets))
    at = at[row[: len(at)] == row[3:]]
    return [(x.astype(np.int64), r) for x, r in (word, (scan.hashes(at, at + 4) % np.uint64(BUCKETS), row[at]))]


def _margins(grams: list[tuple[np.ndarray, np.ndarray]], weights: list[np.ndarray], rows: int) -> np.ndarray:
    out = np.zeros(rows)
    for (bucket, row), weight in zip(grams, weights):
        out += np.bincount(row, weight[bucket], rows) / np.maximum(np.bincount(row, minlength=rows), 1)
    return out


def train(texts: pa.Array, y: np.ndarray) -> Weights:
    """Fit the n-gram weights on four fifths of the texts and the calibration on the rest.

    Each step goes through the texts' grams in parts, so that it needs little memory beside them.
    """
    fifth = np.arange(len(y)) % 5 == 4
    weights = {"words": np.zeros(BUCKETS), "chars": np.zeros(BUCKETS), "shift": np.zeros(1)}
    parts = []
    for i in range(0, len(y), PART_ROWS):
        scan = Scan(texts[i : i + PART_ROWS])
        for name, (bucket, row) in zip(weights, _grams(scan, scan.words())):
            entry, times = np.unique(row * BUCKETS + bucket, return_counts=True)
            row, share = entry // BUCKETS, times / np.bincount(row, minlength=scan.rows)[entry // BUCKETS]
            parts.append((name, slice(i, i + scan.rows), row.astype(np.uint8), (entry % BUCKETS).astype(np.uint16), share.astype(np.float32)))
    adam = Adam(weights, RATE)

    def margins() -> np.ndarray:
        out = np.zeros(len(y))
        for name, place, row, bucket, value in parts:
            out[place] += np.bincount(row, value * weights[name][bucket], place.stop - place.start)
        return out

    for _ in range(STEPS):
        error = np.where(fifth, 0, sigmoid(margins() + weights["shift"]) - y) / max(1, (~fifth).sum())
        slopes = {"words": 1e-7 * weights["words"], "chars": 1e-7 * weights["chars"], "shift": np.array([error.sum()])}
        for name, place, row, bucket, value in parts:
            slopes[name] += np.bincount(bucket, value * error[place][row], BUCKETS)
        adam.step(slopes)
    check = fifth if len(np.unique(y[fifth])) == 2 else np.ones(len(y), bool)
    return {"words": weights["words"], "chars": weights["chars"], "platt": calibrate(margins()[check], y[check])}


def fit_model(docs: DataFrame, labels: DataFrame, max_rows: int = MAX_ROWS) -> Weights:
    """Fit the model on at most ``max_rows`` rows of ``labels`` (``doc_id``, ``quality``).

    Without any labelled document every text is good with probability 0.5, so
    that the fixed rules alone decide.
    """
    neutral = {"words": np.zeros(BUCKETS), "chars": np.zeros(BUCKETS), "platt": np.zeros(2)}
    return fit(docs, labels, "quality", train, neutral, max_rows)


def verdict(text: Column | str, model: Weights) -> Column:
    """A struct with the statistics of each whole text, ``base_failed``, the model's ``probability`` and ``kept``.

    A null text counts as empty; it has no words and is not kept.
    """
    weights, (slope, shift) = [model["words"], model["chars"]], model["platt"]

    @arrow_udf(RESULT)
    def judge(texts: pa.Array) -> pa.Array:
        out = []
        for part in runs(texts):
            scan = Scan(part)
            words = scan.words()
            found = statistics(scan, words)
            failed = (found["n_words"] < MIN_WORDS) | (100 * found["n_repeat_words"] > MAX_REPEAT_PERCENT * found["n_words"])
            probability = sigmoid(slope * _margins(_grams(scan, words), weights, scan.rows) + shift)
            columns = [*(pa.array(found[x].astype(np.int64)) for x in STATISTICS), pa.array(failed), pa.array(probability)]
            columns.append(pa.array(~failed & (probability >= MIN_PROBABILITY)))
            out.append(pa.StructArray.from_arrays(columns, names=[*STATISTICS, "base_failed", "probability", "kept"]))
        return pa.concat_arrays(out)

    return judge(text)

