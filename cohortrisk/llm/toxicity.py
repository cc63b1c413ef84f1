"""Toxicity score: a support vector machine with a subsequence kernel on words.

Two words are alike when they share subsequences of three characters; each
character of a subsequence's span costs a factor, so ``idiot`` stays close to
``idxiot``. Signs between letters are skipped and letters written apart are read
as one word, so ``id.iot`` and ``i d i o t`` equal it. Only spans of up to ``SPAN`` characters count.

The kernel is approximated from a few landmark words (the Nyström method), in
whose space a linear machine is trained. Its decision function is a weighted
sum of kernels with the landmarks, and each of those is a sum over
subsequences, so the whole function folds into one weight per subsequence:
scoring a word never compares it with the landmarks one by one.

A labelled text says only that some word in it is toxic. Training therefore
alternates: pick each toxic text's most telling words, fit, and pick again. A
text's score comes from its most toxic words and their share, calibrated on
texts that the machine has not seen.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf

from .learning import Adam, Weights, fit, sigmoid
from .textscan import Scan, runs

#: Labelled documents the machine is fitted on, at most.
MAX_ROWS = 8_000
LANDMARKS, ROUNDS, WITNESSES = 160, 3, 2
SPAN, DECAY = 7, 0.7
#: Longer words are read in overlapping pieces of this many bytes.
PIECE = 24

#: Character codes: letters 1 to 26, digits 27, bytes of other scripts 28 to 39, anything else 0.
CODES, N_CODES = np.zeros(256, np.int64), 40
CODES[97:123] = CODES[65:91] = np.arange(1, 27)
CODES[48:58] = 27
CODES[128:] = 28 + np.arange(128) % 12

#: Position triples of a piece, by the triple's last position.
TRIPLES = [[(i, j, k) for i in range(max(0, k - SPAN + 1), k) for j in range(i + 1, k)] for k in range(PIECE)]
#: Length of the vector of a word of so many different characters; divides the kernel, so that long words don't win by length.
NORMS = np.sqrt(np.cumsum([1e-9 + sum(DECAY ** (2 * (k - i)) for i, _, k in x) for x in TRIPLES]))


class Units:
    """The distinct words of some texts as rows of character codes, and which text has which."""

    def __init__(self, texts: pa.Array) -> None:
        scan = Scan(texts, fold=True)
        start, end, row = _joined_letters(scan)
        # Further pieces of long words begin SPAN before the last ended, so no subsequence is lost.
        extra = np.maximum(0, -(-(end - start - PIECE) // (PIECE - SPAN)))
        nth = np.arange(int((extra + 1).sum())) - np.repeat(np.cumsum(extra + 1) - extra - 1, extra + 1)
        start, end, self.row = np.repeat(start, extra + 1) + nth * (PIECE - SPAN), np.repeat(end, extra + 1), np.repeat(row, extra + 1)
        end = np.minimum(end, start + PIECE)
        self.rows = scan.rows
        self.keys, first, self.unit = np.unique(scan.hashes(start, end), return_index=True, return_inverse=True)
        at = np.minimum(start[first][:, None] + np.arange(PIECE), max(0, len(scan.data) - 1))
        codes = CODES[scan.data[at]] if len(scan.data) else np.zeros((0, PIECE), np.int64)
        codes[np.arange(PIECE) >= (end - start)[first][:, None]] = 0
        # Signs between letters are dropped, not counted as gaps.
        self.codes = np.take_along_axis(codes, np.argsort(codes == 0, axis=1, kind="stable"), 1)
        self.size = (self.codes > 0).sum(1)


def _joined_letters(scan: Scan) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Words, where a run of three or more one-letter words of a text counts as one."""
    single = (scan.end - scan.start == 1) & (CODES[scan.data[scan.start]] > 0)
    follows = np.zeros(len(single), bool)
    follows[1:] = single[1:] & single[:-1] & (scan.row[1:] == scan.row[:-1])
    head = np.flatnonzero(~follows)
    size = np.diff(np.append(head, len(single)))
    apart = np.repeat(size < 3, size)
    head = np.flatnonzero(~follows | apart)
    last = np.append(head[1:], len(single)) - 1
    return scan.start[head], scan.end[last] if len(head) else scan.end, scan.row[head]


def subsequences(codes: np.ndarray, size: np.ndarray):
    """For each word length present: the words' numbers, and code and weight of each of their subsequences in turn."""
    for n in np.unique(size[size > 2]):
        words = np.flatnonzero(size == n)
        columns = np.ascontiguousarray(codes[words].T)
        yield words, NORMS[n - 1], ((columns[i] * N_CODES + columns[j]) * N_CODES + columns[k] for x in TRIPLES[:n] for i, j, k in x), (DECAY ** (k - i) for x in TRIPLES[:n] for i, _, k in x)


def margins(codes: np.ndarray, size: np.ndarray, table: np.ndarray) -> np.ndarray:
    """The decision function of each word: ``table`` has a weight per subsequence (and columns, if it has more functions)."""
    out = np.zeros((len(codes), *table.shape[1:]))  # words of one or two letters have no subsequence and stay 0
    for words, norm, found, weights in subsequences(codes, size):
        total = np.zeros((len(words), *table.shape[1:]))
        for code, weight in zip(found, weights):
            total += weight * table[code]
        out[words] = total / norm
    return out


def text_features(units: Units, word_margins: np.ndarray) -> np.ndarray:
    """Highest margin of each text, how many words have a positive one, and their share."""
    value = word_margins[units.unit]
    best = np.full(units.rows, -2.0)
    np.maximum.at(best, units.row, value)
    hits, n = np.bincount(units.row, value > 0, units.rows), np.bincount(units.row, minlength=units.rows)
    return np.stack([np.clip(best, -2, 2), np.log1p(hits), np.sqrt(hits / np.maximum(n, 1)), np.ones(units.rows)], 1)


def train(texts: pa.Array, y: np.ndarray) -> Weights:
    """Fit the machine on three quarters of the texts and the score on the rest."""
    rng, rest = np.random.default_rng(8), np.arange(len(y)) % 4 == 3
    groups = [(i, Units(texts[i : i + 200])) for i in range(0, len(y), 200)]
    keys, first, back = np.unique(np.concatenate([u.keys for _, u in groups]), return_index=True, return_inverse=True)
    codes, size = (np.concatenate([getattr(u, x) for _, u in groups])[first] for x in ("codes", "size"))
    shift = np.cumsum([0, *(len(u.keys) for _, u in groups)])
    pairs = np.unique(np.concatenate([(u.row + i) * len(keys) + back[u.unit + s] for (i, u), s in zip(groups, shift)]))
    text, word = pairs // max(1, len(keys)), pairs % max(1, len(keys))
    used = ~rest[text]
    toxic, clean = (np.bincount(word[used & (y[text] == label)], minlength=len(keys)) for label in (1, 0))
    n_toxic, n_clean = ((y[~rest] == label).sum() for label in (1, 0))
    evidence = np.log((toxic + 1) / (n_toxic + 2)) - np.log((clean + 1) / (n_clean + 2)) - 4.0 * (toxic < 2)

    telling = np.argsort(-evidence, kind="stable")[: LANDMARKS // 2]
    common = rng.permutation(np.flatnonzero(clean > 0))[: LANDMARKS // 2]
    marks = np.unique(np.concatenate([telling, common]))
    table = np.zeros((N_CODES**3, len(marks)), np.float32)
    for words, norm, found, weights in subsequences(codes[marks], size[marks]):
        for code, weight in zip(found, weights):
            np.add.at(table, (code, words), weight / norm)
    value, vector = np.linalg.eigh(margins(codes[marks], size[marks], table))
    root = (vector / np.sqrt(np.maximum(value, 1e-3))) @ vector.T

    score, folded = evidence, np.zeros(N_CODES**3)
    bad, good = np.flatnonzero(used & (y[text] == 1)), np.unique(word[used & (y[text] == 0)])
    for _ in range(ROUNDS):
        order = bad[np.lexsort((-score[word[bad]], text[bad]))]
        begin = np.searchsorted(text[order], text[order])
        witness = word[order[np.arange(len(order)) - begin < WITNESSES]]
        witness = witness[evidence[witness] > 0]
        hard = good[np.argsort(-score[good] + 9.0 * (evidence[good] > 1), kind="stable")[:2_000]]
        others = np.concatenate([rng.permutation(good)[:6_000], hard])
        others = others[evidence[others] <= 1]
        x = margins(codes[np.concatenate([witness, others])], size[np.concatenate([witness, others])], table) @ root
        side = np.repeat([1.0, -1.0], [len(witness), len(others)])
        share = np.repeat([0.5 / max(1, len(witness)), 0.5 / max(1, len(others))], [len(witness), len(others)])
        machine = {"v": np.zeros(len(marks)), "b": np.zeros(1)}
        adam = Adam(machine, 0.05)
        for _ in range(300):
            slack = np.maximum(0, 1 - side * (x @ machine["v"] + machine["b"]))
            pull = -2 * share * side * slack
            adam.step({"v": x.T @ pull + 1e-3 * machine["v"], "b": np.array([pull.sum()])})
        folded = table @ (root @ machine["v"])
        score = margins(codes, size, folded) + machine["b"]

    found = np.concatenate([text_features(u, score[back[s : s + len(u.keys)]]) for (_, u), s in zip(groups, shift)])
    check = rest if len(np.unique(y[rest])) == 2 else np.ones(len(y), bool)
    final = {"w": np.zeros(found.shape[1])}
    adam = Adam(final, 0.05)
    for _ in range(1_500):
        adam.step({"w": found[check].T @ (sigmoid(found[check] @ final["w"]) - y[check]) / check.sum() + 1e-4 * final["w"]})
    return {"table": folded.astype(np.float32), "bias": machine["b"], "text": final["w"]}


def fit_model(docs: DataFrame, labels: DataFrame, max_rows: int = MAX_ROWS) -> Weights:
    """Fit the machine on at most ``max_rows`` rows of ``labels`` (``doc_id``, ``toxic``).

    Without any labelled document every text is toxic with probability 0.25, so
    that none is taken for toxic unheard.
    """
    neutral = {"table": np.zeros(N_CODES**3, np.float32), "bias": np.zeros(1), "text": np.array([0.0, 0.0, 0.0, -np.log(3)])}
    return fit(docs, labels, "toxic", train, neutral, max_rows)


def score(text: Column | str, model: Weights) -> Column:
    """The probability, from 0 to 1, that a whole text is toxic. A null text counts as empty."""

    @arrow_udf("double")
    def judge(texts: pa.Array) -> pa.Array:
        out = []
        for part in runs(texts):
            units = Units(part)
            out.append(text_features(units, margins(units.codes, units.size, model["table"]) + model["bias"]) @ model["text"])
        return pa.array(sigmoid(np.concatenate(out)))

    return judge(text)
