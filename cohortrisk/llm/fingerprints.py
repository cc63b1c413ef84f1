"""Document fingerprints: I-Match over randomised subsets of the corpus lexicon.

The lexicon is the band of words that are neither too common in the corpus nor
unknown to it, by inverse document frequency. A random subset of the lexicon
turns a text into the hash of the distinct words it has from that subset. Two
texts agree there if no word in which they differ is in the subset, so the
share of subsets in which they agree tells how much they have in common.

For that share to be telling, a subset should hold about one word of the text.
Subsets therefore come in tiers, each a quarter as dense as the one before,
and a text is hashed with the two tiers that suit its number of words.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from .textscan import BASE, Scan, blocks, mix, runs

#: Natural logarithm of documents by documents with the word: at most one document in five has it, and at least one does.
MIN_IDF, MAX_IDF = 1.6, 40.0
#: Words are counted in so many hash buckets, so the lexicon has a fixed size.
LEXICON_BITS = 20
SUBSETS = 64


def lexicon(docs: DataFrame, min_idf: float = MIN_IDF, max_idf: float = MAX_IDF) -> bytes:
    """The words of all texts of ``docs`` (``text``) whose inverse document frequency lies in the band, as a bitmap of hash buckets."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << LEXICON_BITS, np.int64)
        for batch in batches:
            for run in blocks(batch):
                scan = Scan(run.column("text"), fold=True)
                total += np.bincount(np.unique((scan.row << LEXICON_BITS) + _bucket(scan.words())) & ((1 << LEXICON_BITS) - 1), minlength=len(total))
        found = np.flatnonzero(total)
        for at in range(0, len(found), 100_000):
            part = found[at : at + 100_000]
            yield pa.RecordBatch.from_arrays([pa.array(part), pa.array(total[part])], names=["bucket", "n"])

    n = docs.count()
    idf = F.log(F.lit(float(max(n, 1))) / F.col("n"))
    band = docs.select("text").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).where(idf.between(min_idf, max_idf))
    place = F.col("bucket") + 1  # Spark numbers the places of a bitmap from 1
    maps = band.groupBy(F.bitmap_bucket_number(place).alias("nth")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits"))
    out = np.zeros((1 << LEXICON_BITS) // 8, np.uint8)
    for row in maps.collect():  # 32 rows of 4 KB at most
        out[(row.nth - 1) * 4096 : row.nth * 4096] = np.frombuffer(bytes(row.bits), np.uint8)
    return out.tobytes()


def _bucket(words: np.ndarray) -> np.ndarray:
    return (words >> np.uint64(64 - LEXICON_BITS)).astype(np.int64)


def sketch(texts: pa.Array, band: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First tier of each text, and for its two tiers the hash of the words that each subset takes from it (0: none)."""
    scan = Scan(texts, fold=True)
    words, rows = scan.words(), scan.rows
    order = np.lexsort((words, scan.row))
    row, words = scan.row[order], words[order]
    new = np.ones(len(row), bool)
    new[1:] = (row[1:] != row[:-1]) | (words[1:] != words[:-1])
    row, words = row[new], words[new]
    inside = band[_bucket(words)]
    # A text with no word in the band is told by all its words.
    inside |= (np.bincount(row, inside, rows) == 0)[row]
    row, words = row[inside], words[inside]
    size = np.bincount(row, minlength=rows)
    tier = np.clip(np.floor(np.log2(np.maximum(size, 1)) / 2), 1, 14).astype(np.int64)
    out = np.zeros((rows, 2, SUBSETS), np.uint64)
    for level in range(2):
        for t in np.unique(tier) + level:
            of = np.flatnonzero(tier[row] + level == t)
            # One hash deals a word to one of 4**t subsets; dense tiers need several such deals for all their subsets.
            for deal in range(max(1, SUBSETS // 4**t)):
                drawn = (mix(words[of] ^ mix(np.array([t * 64 + deal], np.uint64))) % np.uint64(4**t)).astype(np.int64)
                hit = drawn < SUBSETS
                np.add.at(out, (row[of][hit], level, deal * 4 ** int(t) + drawn[hit]), mix(words[of][hit]))
    return tier, np.where(out == 0, 0, mix(out) % np.uint64(65_535) + np.uint64(1)).astype("<u2")


def fingerprint(text: Column | str, lexicon_bits: bytes) -> Column:
    """The fingerprint of each whole text, as text. Equal texts have equal fingerprints; a null text counts as empty."""

    @arrow_udf("string")
    def sign(texts: pa.Array) -> pa.Array:
        band, out = np.unpackbits(np.frombuffer(lexicon_bits, np.uint8), bitorder="little").astype(bool), []
        for part in runs(texts):
            tier, values = sketch(part, band)
            out += [base64.b64encode(bytes([t]) + v.tobytes()).decode() for t, v in zip(tier.tolist(), values)]
        return pa.array(out, pa.string())

    return sign(text)


def likeness(a: Column | str, b: Column | str) -> Column:
    """How much two fingerprinted texts have in common, from 0 to 1: an estimate of the share of their lexicon words that both have.

    Null if either fingerprint is.
    """

    @arrow_udf("double")
    def compare(left: pa.Array, right: pa.Array) -> pa.Array:
        gone = np.asarray(left.is_null()) | np.asarray(right.is_null())
        sides = [_decode(x) for x in (left, right)]
        (tier_a, a_values), (tier_b, b_values) = sides
        total, n = np.zeros(len(left)), np.zeros(len(left))
        for i in range(2):
            for j in range(2):
                same = tier_a + i == tier_b + j
                x, y = a_values[:, i], b_values[:, j]
                equal, empty = (x == y).sum(1), ((x == 0) & (y == 0)).sum(1)
                # Agreement falls with the words that differ as emptiness does with all words of both.
                found = 1 - np.log((equal + 0.5) / (SUBSETS + 0.5)) / np.log((empty + 0.5) / (SUBSETS + 1))
                total += np.where(same, np.clip(found, 0, 1), 0)
                n += same
        out = np.where((a_values == b_values).all((1, 2)) & (tier_a == tier_b), 1.0, total / np.maximum(n, 1))
        return pa.array(out, mask=gone)

    return compare(a, b)


def _decode(prints: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    blank = base64.b64encode(bytes(1 + 4 * SUBSETS)).decode()
    raw = np.frombuffer(b"".join(base64.b64decode(x) for x in prints.fill_null(blank).to_pylist()), np.uint8).reshape(-1, 1 + 4 * SUBSETS)
    return raw[:, 0].astype(np.int64), np.ascontiguousarray(raw[:, 1:]).view("<u2").reshape(-1, 2, SUBSETS)
