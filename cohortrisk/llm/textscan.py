"""Vectorised word scanning of text columns, shared by the operators that count or hash words.

Tasks receive texts as Arrow batches. The scanner works on the column's UTF-8
buffer: it finds every word of every text and hashes it with NumPy, so no
Python object is made per word. A word is a maximal run of characters other
than the ASCII white space ``\\x20 \\x09-\\x0D``, or than other ASCII characters
that the caller names; those are single bytes in UTF-8, so byte positions are
enough.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

#: Bytes of text scanned at once; a longer text is scanned whole, by itself.
BLOCK_BYTES = 1 << 18

SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

#: In folded text, all ASCII characters but letters, and all but letters and digits.
NOT_LETTER = np.arange(256) < 128
NOT_LETTER[97:123] = False
NOT_WORD = NOT_LETTER.copy()
NOT_WORD[48:58] = False

BASE = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values (the finaliser of MurmurHash3), one to one."""
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xFF51AFD7ED558CCD)
    x ^= x >> np.uint64(33)
    x *= np.uint64(0xC4CEB9FE1A85EC53)
    x ^= x >> np.uint64(33)
    return x


def uniform(x: np.ndarray) -> np.ndarray:
    """Hash values as numbers in (0, 1)."""
    return ((x >> np.uint64(11)).astype(np.float64) + 0.5) / float(1 << 53)


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """BASE**i and its inverse modulo 2**64, for i < n."""
    inverse = np.uint64(pow(int(BASE), -1, 1 << 64))
    out = []
    for factor in (BASE, inverse):
        steps = np.full(n, factor, np.uint64)
        steps[0] = 1
        out.append(np.cumprod(steps, dtype=np.uint64))
    return out[0], out[1]


#: Powers for usual blocks stay with the worker; those for a longer text go with it.
_usual_powers = lru_cache(maxsize=1)(_powers)


def blocks(batch: pa.RecordBatch, column: str = "text", max_bytes: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows of about ``max_bytes`` of text each, so that memory stays bounded."""
    if not batch.num_rows:
        return
    ends = np.cumsum(byte_lengths(batch.column(column)))
    at = 0
    while at < batch.num_rows:
        before = ends[at - 1] if at else 0
        to = max(at + 1, int(np.searchsorted(ends, before + max_bytes, "right")))
        yield batch.slice(at, to - at)
        at = to


def runs(texts: pa.Array) -> list[pa.Array]:
    """A column cut as by :func:`blocks`; one empty run for an empty column."""
    return [x.column(0) for x in blocks(pa.RecordBatch.from_arrays([texts], names=["text"]))] or [texts]


def byte_lengths(texts: pa.Array) -> np.ndarray:
    """Length of each text in bytes; null is 0."""
    return np.diff(buffers(texts)[1])


def buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts, and where each begins (one more entry than texts). Null texts are empty."""
    if texts.null_count:
        texts = texts.fill_null("")
    wide = pa.types.is_large_string(texts.type)
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    kind = np.int64 if wide else np.int32
    offsets = np.frombuffer(offsets, kind)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    raw = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]] if data is not None else np.zeros(0, np.uint8)
    return raw, offsets - offsets[0]


class Scan:
    """The words of a column of texts.

    ``data`` holds the bytes of all texts, ``offsets`` where each begins.
    ``start``, ``end`` and ``row`` give each word's byte range and its text's
    number; words stand in text order. ``apart`` marks the bytes between words.
    """

    def __init__(self, texts: pa.Array, fold: bool = False, apart: np.ndarray = SPACE) -> None:
        raw, self.offsets = buffers(texts)
        self.data = LOWER[raw] if fold else raw
        self.rows = len(texts)
        word = ~apart[self.data]
        n = len(word)
        edge = np.zeros(n + 1, bool)
        edge[self.offsets] = True
        first, last = word.copy(), word.copy()
        if n:
            first[1:] &= ~word[:-1] | edge[1:n]
            last[:-1] &= ~word[1:] | edge[1:n]
        self.start, self.end = np.flatnonzero(first), np.flatnonzero(last) + 1
        self.row = np.searchsorted(self.offsets, self.start, "right") - 1
        self.n_words = np.bincount(self.row, minlength=self.rows)
        self._sums: np.ndarray | None = None
        self._factors: tuple[np.ndarray, np.ndarray] | None = None

    def hashes(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """A 64-bit hash of the bytes of each range; equal bytes give equal hashes wherever they stand."""
        if self._factors is None:
            size = len(self.data) + 1
            self._factors = _usual_powers(2 * BLOCK_BYTES) if size <= 2 * BLOCK_BYTES else _powers(size)
        power, inverse = self._factors
        if self._sums is None:
            self._sums = np.zeros(len(self.data) + 1, np.uint64)
            np.cumsum((self.data.astype(np.uint64) + np.uint64(1)) * power[: len(self.data)], out=self._sums[1:])
        return mix((self._sums[end] - self._sums[start]) * inverse[start])

    def words(self) -> np.ndarray:
        """The hash of each word."""
        return self.hashes(self.start, self.end)

    def strings(self, word: np.ndarray) -> pa.Array:
        """The words of these numbers, as written in ``data``."""
        size = self.end[word] - self.start[word]
        ends = np.cumsum(size)
        at = np.arange(int(size.sum())) + np.repeat(self.start[word] - ends + size, size)
        offsets = np.concatenate([[0], ends]).astype(np.int32)
        return pa.StringArray.from_buffers(len(word), pa.py_buffer(offsets), pa.py_buffer(self.data[at]))

    def grams(self, hashes: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Hash and text number of each run of ``n`` successive words of one text, given the words' hashes."""
        if len(hashes) < n:
            return np.zeros(0, np.uint64), np.zeros(0, np.int64)
        size = len(hashes) - n + 1
        out = hashes[:size].copy()
        for i in range(1, n):
            out = mix(out * BASE + hashes[i : i + size])
        whole = self.row[:size] == self.row[n - 1 :]
        return out[whole], self.row[:size][whole]
