"""Passages of benchmark items inside documents.

Each item is cut into windows of ``WINDOW`` successive words (a shorter item is
one window). A document is contaminated where such a window occurs in it. Finding
them is a set join: a window can only occur where all its shingles, runs of up
to five words, occur, so it suffices to look for its rarest one.

1. One pass over the documents keeps the passages in which shingles of the
   items follow one another; a bitmap of fixed size tells which shingles those
   are. Almost all text ends here.
2. Equal passages are collapsed, however many documents share them, and their
   shingles counted.
3. Each window is joined to the passages by its rarest shingle alone. The
   shingle's place in both tells where the window would have to begin; it must
   fit into the passage, and its words are then compared there one by one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..workspace import materialize
from .textscan import NOT_WORD, Scan, blocks

WINDOW, SHINGLE_WORDS = 10, 5
#: Places of the bitmap of shingles. With more shingles than that, more text gets past the first pass; results stay the same.
FILTER_BITS = 24

#: The same result stated for DuckDB over the tables ``documents`` and ``benchmark``, with the items' ids listed as text.
CONTAMINATION_SQL = r"""
WITH doc AS (
  SELECT doc_id, regexp_extract_all(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS w FROM documents),
item AS (
  SELECT item_id, regexp_extract_all(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS w FROM benchmark),
windows AS (
  SELECT item_id, array_to_string(w[i + 1 : i + 10], ' ') AS words, least(len(w), 10) AS n
  FROM (SELECT item_id, w, unnest(range(greatest(len(w) - 9, 1))) AS i FROM item WHERE len(w) > 0)),
places AS (
  SELECT doc_id, n, i, array_to_string(w[i + 1 : i + n], ' ') AS words
  FROM (SELECT doc_id, w, n, unnest(range(len(w) - n + 1)) AS i FROM doc, (SELECT DISTINCT n FROM windows) WHERE len(w) >= n)),
found AS (SELECT doc_id, item_id, i, p.n FROM places p JOIN windows USING (words)),
hit AS (SELECT doc_id, count(DISTINCT place) AS n_hit FROM (SELECT doc_id, unnest(range(i, i + n)) AS place FROM found) GROUP BY ALL),
items AS (SELECT doc_id, count(*) AS n_items, string_agg(id, ',' ORDER BY id) AS ids FROM (SELECT DISTINCT doc_id, item_id::VARCHAR AS id FROM found) GROUP BY ALL)
SELECT doc_id, len(w)::BIGINT AS n_words, coalesce(n_hit, 0)::BIGINT AS n_hit, coalesce(n_items, 0)::BIGINT AS n_items,
  sha256(coalesce(ids, '')) AS items_sha256, coalesce(n_hit, 0) > 0 AS contaminated
FROM doc LEFT JOIN hit USING (doc_id) LEFT JOIN items USING (doc_id)
"""


def windows(items: DataFrame) -> DataFrame:
    """``item_id``, ``window`` (its words, joined by spaces) and ``length`` of every window; items without words have none."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for run in blocks(batch):
                scan = Scan(run.column("text"), fold=True, apart=NOT_WORD)
                words, ends, out = scan.strings(np.arange(len(scan.start))).to_pylist(), np.cumsum(scan.n_words), []
                for item_id, n, end in zip(run.column("item_id").to_pylist(), scan.n_words.tolist(), ends.tolist()):
                    size = min(n, WINDOW)
                    out += [(item_id, " ".join(words[i : i + size]), size) for i in range(end - n, end - size + 1) if size]
                columns = list(zip(*out)) or [()] * 3
                yield pa.RecordBatch.from_arrays([pa.array(list(x), t) for x, t in zip(columns, (pa.int64(), pa.string(), pa.int32()))], names=["item_id", "window", "length"])

    return items.select("item_id", "text").mapInArrow(cut, "item_id long, window string, length int")


def shingle_size(length: Column | int) -> Column:
    return F.least(F.lit(SHINGLE_WORDS), length)


def shingles(words: Column, size: Column) -> Column:
    """Each run of ``size`` words, joined by spaces, in order."""
    return F.transform(F.sequence(F.lit(1), F.size(words) - size + 1), lambda i: F.array_join(F.slice(words, i, size), " "))


def passages(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """One row per document with ``row``, ``doc_id``, ``n_words`` and ``passages``, the parts in which windows may occur.

    ``wanted`` has the ``shingle`` texts of all windows, their ``size`` and the
    ``length`` of the window. ``row`` keeps documents of one id apart.
    """

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scan = Scan(batch.column("shingle"), apart=NOT_WORD)
            words, found = scan.words(), np.zeros(batch.num_rows, np.uint64)
            for size in range(1, SHINGLE_WORDS + 1):
                hashes, row = scan.grams(words, size)
                whole = scan.n_words[row] == size
                found[row[whole]] = hashes[whole]
            yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64))], names=["hash"])

    place = F.shiftrightunsigned("hash", 64 - FILTER_BITS) + 1  # Spark numbers the places of a bitmap from 1
    maps = wanted.select("shingle").mapInArrow(hashed, "hash long").groupBy(F.bitmap_bucket_number(place).alias("nth")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits"))
    bits = np.zeros((1 << FILTER_BITS) // 8, np.uint8)
    for row in maps.collect():  # 512 rows of 4 KB at most
        bits[(row.nth - 1) * 4096 : row.nth * 4096] = np.frombuffer(bytes(row.bits), np.uint8)
    # How many shingles in a row the shortest window of each shingle size has: five rows at most.
    least = {r["size"]: r.least for r in wanted.groupBy("size").agg(F.min(F.col("length") - F.col("size") + 1).alias("least")).collect()}

    def scan_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = TaskContext.get().partitionId() << 40
        for batch in batches:
            for run in blocks(batch):
                scan = Scan(run.column("text"), fold=True, apart=NOT_WORD)
                first, last, owner = _marked(scan, bits, least)
                found: list[list[str]] = [[] for _ in range(run.num_rows)]
                words = scan.strings(np.arange(len(scan.start))) if len(first) else None
                for a, b, own in zip(first.tolist(), last.tolist(), owner.tolist()):
                    found[own].append(" ".join(words.slice(a, b - a + 1).to_pylist()))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(range(row, row + run.num_rows), pa.int64()), run.column("doc_id"), pa.array(scan.n_words.astype(np.int64)), pa.array(found, pa.list_(pa.string()))],
                    names=["row", "doc_id", "n_words", "passages"],
                )
                row += run.num_rows

    return docs.select("doc_id", "text").mapInArrow(scan_texts, "row long, doc_id long, n_words long, passages array<string>")


def _marked(scan: Scan, bits: np.ndarray, least: dict[int, int]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First word, last word and text number of each stretch of words that windows may cover."""
    words, n = scan.words(), len(scan.start)
    cover = np.zeros(n + 1, np.int64)
    for size, run in least.items():
        hashes, _ = scan.grams(words, size)
        if not len(hashes):
            continue
        place = (hashes >> np.uint64(64 - FILTER_BITS)).astype(np.int64)
        known = (bits[place >> 3] >> (place & 7).astype(np.uint8) & 1).astype(bool)
        at = np.flatnonzero(scan.row[: n - size + 1] == scan.row[size - 1 :])[known]
        # Shingles that follow one another within a text, as many as a window has at least.
        new = np.ones(len(at), bool)
        new[1:] = (np.diff(at) > 1) | (np.diff(scan.row[at]) > 0)
        head = np.flatnonzero(new)
        length = np.diff(np.append(head, len(at)))
        head, length = head[length >= run], length[length >= run]
        np.add.at(cover, at[head], 1)
        np.add.at(cover, at[head] + length - 1 + size, -1)
    inside = np.cumsum(cover[:-1]) > 0
    opens, closes = inside.copy(), inside.copy()
    if n:
        other = scan.row[1:] != scan.row[:-1]
        opens[1:] &= ~inside[:-1] | other
        closes[:-1] &= ~inside[1:] | other
    first = np.flatnonzero(opens)
    return first, np.flatnonzero(closes), scan.row[first]


def occurrences(found: DataFrame, wanted: DataFrame) -> DataFrame:
    """``key`` (of a passage), ``begin``, ``length`` and ``window`` of every window in the distinct passages ``found`` (``key``, ``passage``, ``times``)."""
    words = F.split("passage", " ")
    sizes = wanted.select("size").distinct()  # five rows at most
    within = found.join(F.broadcast(sizes), F.size(words) >= F.col("size"))
    placed = within.select("key", "times", "size", words.alias("words"), F.posexplode(shingles(words, F.col("size"))).alias("at", "shingle"))
    counts = placed.groupBy("shingle").agg(F.sum("times").alias("n"))
    # Windows with a shingle that no passage has cannot occur.
    rarity = wanted.join(counts, "shingle", "left").groupBy("window", "length", "size")
    rarest = rarity.agg(F.min(F.struct("n", "shingle", "offset")).alias("least"), F.every(F.col("n").isNotNull()).alias("possible")).where("possible")
    prefix = materialize(rarest.select("window", "length", F.col("least.shingle").alias("shingle"), F.col("least.offset").alias("offset")), "window-prefixes")

    # Words around the shingle as far as a window can reach.
    ahead = F.least(F.col("at"), F.lit(WINDOW) - F.col("size"))
    around = F.slice("words", F.col("at") - ahead + 1, ahead + WINDOW)
    near = placed.select("key", "at", "shingle", ahead.alias("ahead"), around.alias("around"))
    first = F.col("ahead") - F.col("offset")
    fits = (first >= 0) & (first + F.col("length") <= F.size("around"))
    same = F.when(fits, F.array_join(F.slice("around", first + 1, F.col("length")), " ") == F.col("window"))
    return near.join(prefix, "shingle").where(same).select("key", (F.col("at") - F.col("offset")).alias("begin"), "length", "window")


def covered(spans: str) -> Column:
    """Words inside at least one of the spans, an array of ``begin`` and ``length`` in order."""
    start = F.struct(F.lit(0).alias("end"), F.lit(0).cast("long").alias("n"))

    def add(done: Column, span: Column) -> Column:
        end = F.greatest(done["end"], span["begin"] + span["length"])
        return F.struct(end.alias("end"), (done["n"] + end - F.greatest(done["end"], span["begin"])).cast("long").alias("n"))

    return F.aggregate(spans, start, add)["n"]


def contaminated(docs: DataFrame, items: DataFrame) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_hit`` (words inside occurring windows) and ``items`` (ids whose windows occur) for every row of ``docs``.

    ``docs`` has ``doc_id`` and ``text``, ``items`` has ``item_id`` and ``text``;
    other columns are ignored. Words are runs of letters and digits, the ASCII
    ones in lower case. A null text has none. Items that share an id count as one,
    those without an id as none.
    """
    cut = materialize(windows(items), "windows")
    distinct, words = cut.select("window", "length").distinct(), F.split("window", " ")
    sized = distinct.withColumn("size", shingle_size(F.col("length")))
    wanted = materialize(sized.select("window", "length", "size", F.posexplode(shingles(words, F.col("size"))).alias("offset", "shingle")), "window-shingles")
    scanned = materialize(passages(docs, wanted), "passages")

    places = scanned.select("row", F.explode("passages").alias("passage")).withColumn("key", F.md5("passage"))
    found = materialize(places.groupBy("key", "passage").agg(F.count("*").alias("times")), "distinct-passages")
    hits = materialize(occurrences(found, wanted), "window-places")
    n_hit = hits.groupBy("key").agg(covered(F.array_sort(F.collect_set(F.struct("begin", "length")))).alias("n_hit"))
    named = hits.select("key", "window").join(cut.select("window", "item_id"), "window").groupBy("key").agg(F.collect_set("item_id").alias("items"))
    of_passage = materialize(n_hit.join(named, "key"), "passage-items")

    of_row = places.select("row", "key").join(of_passage, "key").groupBy("row").agg(F.sum("n_hit").alias("n_hit"), F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items"))
    none = F.array().cast("array<long>")
    return scanned.join(of_row, "row", "left").select("doc_id", "n_words", F.coalesce("n_hit", F.lit(0).cast("long")).alias("n_hit"), F.coalesce("items", none).alias("items"))
