"""Near-copies: classes of documents whose texts share most of their word shingles.

A text is a weighted set: runs of five successive words, weighted by how often
they occur. Its signature is a DartMinHash. Every unit of weight of every
element is a region at which darts are thrown; where and when a dart lands
follows from a hash, so equal regions get equal darts in every text. Each dart
belongs to one of the signature's coordinates, and a coordinate keeps its
earliest dart. Two texts agree in a coordinate with a probability equal to
their weighted Jaccard similarity, and a text costs time in proportion to its
own weight plus the signature's length, not their product.

Texts that agree in all coordinates of a band share a bucket. Equal texts are
joined first, so that buckets hold different texts only. Candidates are then
checked exactly:

1. Each bucket's best-connected text is its centre, and every member is
   compared with it: as many pairs as members.
2. Buckets that hold texts far from their centre may hide further links. Their
   texts are joined by their rarest shingles: two near-copies always share one
   among the few that stand first in each when shingles are ordered by rarity.

Texts around one template that are alike but not near-copies have rare shingles
of their own where they replace its words, so that few of their pairs meet.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..workspace import materialize
from .textscan import BASE, Scan, blocks, mix, uniform

SHINGLE_WORDS = 5
SIMILARITY = 0.8
#: At a similarity of 0.8, 21 bands of 6 miss one pair in 600; at 0.85, one in 20,000.
BANDS, BAND_ROWS = 21, 6
#: Darts thrown at a text for each coordinate, beyond the logarithm of their number; a text left with an empty coordinate gets more.
SPARE_DARTS = 3.0
#: Places of the filter that finds the texts to compare.
FILTER_BITS = 23


def darts(row: np.ndarray, element: np.ndarray, weight: np.ndarray, rows: int, k: int) -> np.ndarray:
    """DartMinHash signatures (``rows`` x ``k``) of weighted sets given as (row, element hash, weight > 0) entries.

    A row without entries has an all-zero signature.
    """
    layers = np.ceil(weight).astype(np.int64)
    entry = np.repeat(np.arange(len(row)), layers)
    layer = np.arange(len(entry)) - np.repeat(np.cumsum(layers) - layers, layers)
    region, owner = mix(element[entry] + layer.astype(np.uint64) * BASE), row[entry]
    height = np.minimum(1.0, weight[entry] - layer)
    total = np.bincount(row, weight, rows)
    signature, earliest = np.zeros((rows, k), np.uint64), np.full(rows * k, np.inf)
    until = k * (np.log(k) + SPARE_DARTS) / np.maximum(total, 1e-12)
    todo = total > 0
    while todo.any():
        live = np.flatnonzero(todo[owner])
        time, throw = np.zeros(len(live)), 0
        while len(live):
            throw += 1
            dart = mix(region[live] + np.uint64(throw))
            time = time - np.log(uniform(dart))
            soon = time <= until[owner[live]]
            live, time, dart = live[soon], time[soon], dart[soon]
            # The top layer of a fractional weight is hit only below its height.
            hit = uniform(mix(dart + BASE)) < height[live]
            slot = owner[live][hit] * k + (mix(dart[hit] ^ BASE) % np.uint64(k)).astype(np.int64)
            np.minimum.at(earliest, slot, time[hit])
            won = time[hit] == earliest[slot]
            signature.reshape(-1)[slot[won]] = dart[hit][won]
        todo &= np.isinf(earliest).reshape(rows, k).any(1)
        until[todo] *= 2
    return signature


def shingles(scan: Scan, words: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text number, hash and count of each distinct shingle. A text of fewer than five words has one, all its words."""
    found, row = scan.grams(words, SHINGLE_WORDS)
    short = np.flatnonzero((scan.n_words > 0) & (scan.n_words < SHINGLE_WORDS))
    first = np.searchsorted(scan.row, short)
    whole = np.zeros(len(short), np.uint64)
    for i in range(SHINGLE_WORDS - 1):
        more = scan.n_words[short] > i
        whole[more] = mix(whole[more] * BASE + words[first[more] + i])
    found, row = np.concatenate([found, whole]), np.concatenate([row, short])
    order = np.lexsort((found, row))
    found, row = found[order], row[order]
    new = np.ones(len(row), bool)
    new[1:] = (found[1:] != found[:-1]) | (row[1:] != row[:-1])
    at = np.flatnonzero(new)
    return row[at], found[at], np.diff(np.append(at, len(row)))


def signatures(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``words_key`` (equal for texts of equal words) and ``bands``, the bucket of each band, for every whole text."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for run in blocks(batch):
                scan = Scan(run.column("text"))
                words = scan.words()
                row, element, count = shingles(scan, words)
                coordinates = darts(row, element, count.astype(float), scan.rows, BANDS * BAND_ROWS).reshape(-1, BANDS, BAND_ROWS)
                bucket = np.broadcast_to(np.arange(1, BANDS + 1, dtype=np.uint64), coordinates.shape[:2])
                for i in range(BAND_ROWS):
                    bucket = mix(bucket * BASE + coordinates[:, :, i])
                ends = np.cumsum(scan.n_words)
                keys = [hashlib.blake2b(words[b - n : b].tobytes(), digest_size=16).digest() for n, b in zip(scan.n_words, ends)]
                full = np.flatnonzero(scan.n_words > 0)
                offsets = np.concatenate([[0], np.cumsum(np.where(scan.n_words > 0, BANDS, 0))]).astype(np.int32)
                bands = pa.ListArray.from_arrays(pa.array(offsets), pa.array(bucket[full].reshape(-1).view(np.int64)))
                yield pa.RecordBatch.from_arrays([run.column("doc_id"), pa.array(keys, pa.binary()), bands], names=["doc_id", "words_key", "bands"])

    return docs.select("doc_id", "text").mapInArrow(sign, "doc_id long, words_key binary, bands array<long>")


def shingle_set(texts: pa.Array) -> pa.Array:
    """A text's shingles as distinct numbers; one that occurs n times gives n numbers, so set similarity is weighted similarity."""
    scan = Scan(texts)
    row, element, count = shingles(scan, scan.words())
    nth = np.arange(int(count.sum())) - np.repeat(np.cumsum(count) - count, count)
    number = (mix(np.repeat(element, count) + nth.astype(np.uint64)) >> np.uint64(32)).astype(np.uint32).view(np.int32)
    offsets = np.concatenate([[0], np.cumsum(np.bincount(row, count, scan.rows))]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(number))


def shingle_sets(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """``doc_id`` and ``own``, the shingle numbers, of at least the documents whose ``doc_id`` is in ``wanted``.

    Texts stay where they are: a bitmap of fixed size tells each task which of
    its documents may be wanted, and only their shingles are sent on.
    """
    place = F.shiftrightunsigned(F.xxhash64("doc_id"), 64 - FILTER_BITS) + 1  # Spark numbers the places of a bitmap from 1
    maps = wanted.groupBy(F.bitmap_bucket_number(place).alias("nth")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits"))
    bits = np.zeros((1 << FILTER_BITS) // 8, np.uint8)
    for row in maps.collect():  # 256 rows of 4 KB at most
        bits[(row.nth - 1) * 4096 : row.nth * 4096] = np.frombuffer(bytes(row.bits), np.uint8)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = batch.column("place").to_numpy(zero_copy_only=False) - 1
            for run in blocks(batch.filter(pa.array((bits[at >> 3] >> (at & 7).astype(np.uint8) & 1).astype(bool)))):
                yield pa.RecordBatch.from_arrays([run.column("doc_id"), shingle_set(run.column("text"))], names=["doc_id", "own"])

    return materialize(docs.select("doc_id", place.alias("place"), "text").mapInArrow(read, "doc_id long, own array<int>"), "shingle-sets")


def distance(a: str, b: str) -> Column:
    """One less the share of two sets' elements that both have."""
    return 2 - 1 / (1 - F.size(F.array_intersect(a, b)) / (F.size(a) + F.size(b)))


def links(texts: DataFrame, docs: DataFrame) -> DataFrame:
    """Pairs (``a``, ``b``) of near-copies among ``texts`` (``doc_id``, ``bands``), enough to connect every class."""
    members = texts.select("doc_id", F.explode("bands").alias("bucket"))
    crowded = members.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1")
    shared = materialize(members.join(crowded, "bucket"), "shared-buckets")
    rank = shared.groupBy("doc_id").agg(F.sum("n").alias("degree"))
    best = F.max(F.struct("degree", (-F.col("doc_id")).alias("first")))
    centres = shared.join(rank, "doc_id").groupBy("bucket").agg((-best["first"]).alias("centre"))
    spokes = materialize(shared.join(centres, "bucket").select("bucket", "doc_id", "centre").where("doc_id <> centre"), "bucket-centres")

    sets = shingle_sets(docs, shared.select("doc_id"))
    of_a, of_b = (sets.select(F.col("doc_id").alias(x), F.col("own").alias(f"{x}_set")) for x in "ab")
    star = spokes.select(F.col("doc_id").alias("a"), F.col("centre").alias("b")).distinct()
    checked = star.join(of_a, "a").join(of_b, "b").select("a", "b", distance("a_set", "b_set").alias("far"))
    checked = materialize(checked, "centre-distances")
    limit = 1 - SIMILARITY + 1e-9
    found = checked.where(F.col("far") <= limit).select("a", "b")

    # Buckets in which some text is not near the centre. Classes that the centres have joined need no further link.
    placed = spokes.join(checked.withColumnsRenamed({"a": "doc_id", "b": "centre"}), ["doc_id", "centre"])
    open_buckets = placed.where(F.col("far") > limit).select("bucket").distinct()
    rest = placed.join(open_buckets, "bucket", "left_semi").select("doc_id").distinct().join(components(found), "doc_id", "left")
    rest = materialize(rest.withColumn("class_id", F.coalesce("class_id", "doc_id")).join(sets, "doc_id"), "open-texts")
    pairs = rare_pairs(rest).join(of_a, "a").join(of_b, "b").where(distance("a_set", "b_set") <= limit).select("a", "b")
    return found.unionByName(pairs)


def rare_pairs(texts: DataFrame) -> DataFrame:
    """Pairs (``a``, ``b``) that hold all near-copies of different classes among ``texts`` (``doc_id``, ``class_id``, ``own``).

    Shingles are ordered by how many texts have them; those of one class only
    come first, as no pair shares them. From the first shingle that two
    near-copies share, each must have enough shingles left for all they share.
    """
    least, both = SIMILARITY - 1e-9, SIMILARITY / (1 + SIMILARITY) - 1e-9
    each = texts.select("doc_id", "class_id", F.size("own").alias("size"), F.explode("own").alias("shingle"))
    spread = each.groupBy("shingle").agg(F.count("*").alias("n"), F.min("class_id").alias("low"), F.max("class_id").alias("high"))
    shared = each.join(spread.where("low <> high").select("shingle", "n"), "shingle").groupBy("doc_id", "class_id", "size")
    ordered = shared.agg(F.array_sort(F.collect_list(F.struct("n", "shingle"))).alias("by_rarity"))
    at = ordered.select("doc_id", "class_id", "size", F.size("by_rarity").alias("shared"), F.posexplode("by_rarity").alias("nth", "entry"))
    left = F.col("shared") - F.col("nth")
    firsts = at.select("doc_id", "class_id", "size", left.alias("left"), "entry.shingle").where(F.col("left") >= least * F.col("size"))
    firsts = materialize(firsts, "rare-shingles")

    # A shingle's largest class is only met by the others, never by itself.
    sizes = firsts.groupBy("shingle", "class_id").agg(F.count("*").alias("n")).groupBy("shingle")
    largest = sizes.agg(F.max_by("class_id", "n").alias("largest"), F.count("*").alias("classes")).where("classes > 1")
    x = firsts.join(largest, "shingle").where("class_id <> largest").select("shingle", *(F.col(c).alias(f"x_{c}") for c in firsts.columns[:4]))
    enough = F.least("x_left", "left") >= both * (F.col("x_size") + F.col("size"))
    met = x.join(firsts, "shingle").where((F.col("x_class_id") != F.col("class_id")) & enough)
    return met.select(F.greatest("x_doc_id", "doc_id").alias("a"), F.least("x_doc_id", "doc_id").alias("b")).distinct()


def components(edges: DataFrame) -> DataFrame:
    """``doc_id`` and ``class_id``, the least id of its component, for every end of ``edges`` (``a``, ``b``).

    Each round hangs every node's larger neighbours, then its smaller ones, on
    the least of its neighbourhood, until all nodes hang on their component's
    least; the number of rounds grows with the logarithm of a component's size.
    """

    def least(neighbours: DataFrame) -> DataFrame:
        return neighbours.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))

    def state(edges: DataFrame) -> tuple:
        return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first())

    edges = materialize(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    before = state(edges)
    while True:
        both = edges.select(F.explode(F.array(F.struct(F.col("a").alias("u"), F.col("b").alias("v")), F.struct(F.col("b").alias("u"), F.col("a").alias("v")))).alias("e")).select("e.*")
        large = both.join(least(both), "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).where("u <> v").distinct()
        small = large.join(least(large), "u").select(F.explode(F.array("u", "v")).alias("a"), F.col("m").alias("b"))
        edges = materialize(small.where("a <> b").distinct(), "links")
        now = state(edges)
        if now == before:
            return edges.select(F.col("a").alias("doc_id"), F.col("b").alias("class_id"))
        before = now


def classes(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``class_id`` for every row of ``docs`` (``doc_id``, ``text``; other columns are ignored).

    Documents with equal words are in one class, and so are those joined by a
    chain of similarities of at least ``SIMILARITY``. The class id is the least
    ``doc_id`` of the class. Texts without words, null ones included, form a
    class of their own.
    """
    signed = materialize(signatures(docs), "signatures")
    texts = materialize(signed.groupBy("words_key").agg(F.min("doc_id").alias("doc_id"), F.first("bands").alias("bands")), "distinct-texts")
    found = components(links(texts, docs))
    of_text = texts.join(found, "doc_id", "left").select("words_key", F.coalesce("class_id", "doc_id").alias("class_id"))
    return signed.select("doc_id", "words_key").join(of_text, "words_key").select("doc_id", "class_id")


def without_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each class of near-copies: the one with the least ``doc_id``. Rows without a ``doc_id`` go."""
    kept = classes(docs).where("class_id = doc_id").select("doc_id")
    return docs.join(kept, "doc_id", "left_semi").dropDuplicates(["doc_id"])
