"""Personal identifiers: fixed forms as seeds, and patterns of context that lead to further ones.

Fixed forms find e-mail addresses, IP addresses, card numbers and phone
numbers that are written as usual. What stands before them often repeats:
``card number:``, ``reach me at``. The two words before the one in which an
identifier begins are a pattern; where a text begins, its start stands for the
missing words. Patterns and identifiers vouch for each other:

* a pattern is trusted by the share of all its occurrences in the corpus that
  lead to a trusted identifier,
* an identifier is trusted if a fixed form matches it, or else by the patterns
  that lead to it.

A few rounds of joins over this graph settle the values. What a trusted pattern
leads to is then taken as an identifier too, however it is written. Only
patterns seen before several different seeds take part, so copies of one text
make none.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from ..workspace import materialize
from .textscan import BASE, Scan, blocks, buffers, mix, runs

KINDS = ("email", "ip", "card", "phone")

DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
#: A match can only begin where a run of digits does, which keeps long numbers from costing quadratic time.
IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
NOT_DIGIT = re.compile(r"[^0-9]")

#: Words that may be identifiers of an unusual form, or parts of one, hold at least a digit or an at sign.
#: A match can only begin where a word does, which keeps long words from costing quadratic time.
UNUSUAL = re.compile(r"(?<![^\x20\x09-\x0D])[^\x20\x09-\x0D]*[0-9@][^\x20\x09-\x0D]*")
#: A number may go on after a word that ends in one, with a word that is nothing else: ``(555) 123-4567``.
NUMBER_END = re.compile(r"(?<!\w)[0-9]+\)?\Z")
NUMBER_PART = re.compile(r"[ ()/-]+[0-9][0-9()/.-]*[,;:!?'\"\]<>|]*")
SIGNS = ".,;:!?'\"()[]<>|"
#: Digits of an identifier of an unusual form without an at sign.
MIN_DIGITS = 4
#: Different seeds a pattern needs, rounds of scoring, and the trust from which patterns and identifiers count.
MIN_SEEDS, ROUNDS = 3, 3
MIN_PATTERN_TRUST, MIN_TRUST = 0.5, 0.8
#: Hash buckets of the filter that finds the patterns' occurrences.
FILTER_BITS = 20

#: Stands for the words missing before a text's first ones.
TEXT_START = np.uint64(1)

Span = tuple[int, int, int]  # start, number of the kind, end


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Non-overlapping addresses from the left, found from their at signs."""
    done, at = 0, text.find("@")
    while at >= 0:
        begin = at
        while begin > done and (text[begin - 1].isascii() and (text[begin - 1].isalnum() or text[begin - 1] in "._%+-")):
            begin -= 1
        domain = DOMAIN.match(text, at + 1) if begin < at else None
        if domain:
            yield begin, domain.end()
            done = domain.end()
        at = text.find("@", max(done, at + 1))


def passes_luhn(digits: str) -> bool:
    doubled = [int(x) * 2 for x in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(x - 9 if x > 9 else x for x in doubled)) % 10 == 0


def usual(text: str) -> list[Span]:
    """Identifiers of the fixed forms, by start and kind; those of one kind don't overlap."""
    found = [(a, 0, b) for a, b in emails(text)]
    for m in IP.finditer(text):
        if all(len(x := part.lstrip("0")) <= 3 and int(x or 0) <= 255 for part in m[0].split(".")):
            found.append((m.start(), 1, m.end()))
    for m in CARD.finditer(text):
        digits = NOT_DIGIT.sub("", m[0])
        if 12 <= len(digits) <= 19 and passes_luhn(digits):
            found.append((m.start(), 2, m.end()))
    for m in PHONE.finditer(text):
        if 9 <= len(NOT_DIGIT.sub("", m[0])) <= 15:
            found.append((m.start(), 3, m.end()))
    return sorted(found)


def unusual(text: str, known: list[Span]) -> list[tuple[int, int]]:
    """Words and numbers of several parts that may be identifiers and touch no known one.

    Parts of digits, brackets and hyphens that follow one another on a line are one number.
    """
    found, goes_on, reach, nth = [], False, 0, 0
    for m in UNUSUAL.finditer(text):
        begin, end = m.span()
        while nth < len(known) and known[nth][0] < end:
            reach, nth = max(reach, known[nth][2]), nth + 1
        if reach > begin:
            goes_on = False
            continue
        if goes_on and NUMBER_PART.fullmatch(text, found[-1][1], end):
            found[-1] = found[-1][0], end
        else:
            found.append((begin, end))
        goes_on = NUMBER_END.search(m[0]) is not None
    return [x for a, b in found if (x := _trimmed(text, a, b))]


def _trimmed(text: str, begin: int, end: int) -> tuple[int, int] | None:
    """A candidate's place without the signs around it, except a bracket whose other half is inside; None if it has too few digits."""
    whole = text[begin:end]
    word = whole.strip(SIGNS)
    if "@" not in word and len(NOT_DIGIT.sub("", word)) < MIN_DIGITS or not word:
        return None
    first = begin + whole.index(word)
    last, surplus = first + len(word), word.count(")") - word.count("(")
    return first - (surplus > 0 and first > begin and text[first - 1] == "("), last + (surplus < 0 and last < end and text[last] == ")")


def _may_hold(texts: pa.Array) -> np.ndarray:
    """Numbers of the texts with a digit or an at sign; the others hold no identifier."""
    data, offsets = buffers(texts)
    sign = ((data >= 48) & (data <= 57)) | (data == 64)
    return np.flatnonzero(np.diff(np.concatenate([[0], np.cumsum(sign)])[offsets]))


def contexts(scan: Scan) -> np.ndarray:
    """Hashes of the two words before each word, and before the end of each text; the start of a text counts as words.

    A text of n words has n + 1, so those of text r begin at r plus the number of words before it.
    """
    words, sizes = scan.words(), scan.n_words + 2
    padded = np.full(len(words) + 2 * scan.rows, TEXT_START)
    padded[np.arange(len(words)) + 2 * (scan.row + 1)] = words
    pairs = mix(padded[:-1] * BASE + padded[1:])
    return np.delete(pairs, np.cumsum(sizes)[:-1] - 1)


def occurrences(docs: DataFrame) -> DataFrame:
    """One row per document, read once: its identifiers of the fixed forms and the words that may be others.

    ``row`` numbers the documents, so that repeated rows stay apart; ``print``
    is a hash of the text, which tells documents of one id apart. ``clues``
    has every identifier or candidate with its ``kind`` (null for a candidate)
    and the hashes of its ``context`` and of its own letters and digits.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = TaskContext.get().partitionId() << 40
        for batch in batches:
            for run in blocks(batch):
                texts, spans, clues = run.column("text"), [[] for _ in range(run.num_rows)], [[] for _ in range(run.num_rows)]
                marked = _may_hold(texts)
                scan = Scan(texts.take(pa.array(marked)), fold=True)
                before = contexts(scan).view(np.int64)
                for nth, i in enumerate(marked.tolist()):
                    text = texts[i].as_py()
                    spans[i] = usual(text)
                    at, n_bytes = 0, int(scan.offsets[nth])
                    for start, end, kind in sorted([*((a, b, k) for a, k, b in spans[i]), *((a, b, -1) for a, b in unusual(text, spans[i]))]):
                        at, n_bytes = start, n_bytes + len(text[at:start].encode())
                        word = int(np.searchsorted(scan.start, n_bytes, "right")) - 1
                        instance = int.from_bytes(hashlib.blake2b(re.sub(r"\W", "", text[start:end]).lower().encode(), digest_size=8).digest(), "little", signed=True)
                        clues[i].append({"context": int(before[word + nth]), "instance": instance, "kind": None if kind < 0 else kind, "start": start, "end": end})
                found = [[{"start": a, "kind": k, "end": b} for a, k, b in own] for own in spans]
                yield pa.RecordBatch.from_arrays([pa.array(range(row, row + run.num_rows), pa.int64()), run.column("doc_id"), run.column("print"), pa.array(found, SPANS), pa.array(clues, CLUES)], names=["row", "doc_id", "print", "spans", "clues"])
                row += run.num_rows

    return materialize(
        docs.select("doc_id", F.xxhash64("text").alias("print"), "text").mapInArrow(
            read,
            "row long, doc_id long, print long, spans array<struct<start: long, kind: int, end: long>>, "
            "clues array<struct<context: long, instance: long, kind: int, start: long, end: long>>",
        ),
        "identifiers",
    )


SPANS = pa.list_(pa.struct([("start", pa.int64()), ("kind", pa.int32()), ("end", pa.int64())]))
CLUES = pa.list_(pa.struct([("context", pa.int64()), ("instance", pa.int64()), ("kind", pa.int32()), ("start", pa.int64()), ("end", pa.int64())]))


def discovered(docs: DataFrame, found: DataFrame) -> DataFrame | None:
    """``row``, ``doc_id``, ``print`` and ``start``, ``kind``, ``end`` of identifiers that only patterns reveal; None where no pattern has enough seeds."""
    clues = found.select("row", "doc_id", "print", F.explode("clues").alias("clue")).select("row", "doc_id", "print", "clue.*")
    seeds = clues.where("kind is not null").groupBy("context").agg(F.count_distinct("instance").alias("seeds")).where(F.col("seeds") >= MIN_SEEDS)
    patterns = materialize(seeds.select("context"), "patterns")
    place = F.shiftrightunsigned("context", 64 - FILTER_BITS) + 1  # Spark numbers the places of a bitmap from 1
    maps = patterns.groupBy(F.bitmap_bucket_number(place).alias("nth")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits"))
    bits = np.zeros((1 << FILTER_BITS) // 8, np.uint8)
    for row in maps.collect():  # 32 rows of 4 KB at most
        bits[(row.nth - 1) * 4096 : row.nth * 4096] = np.frombuffer(bytes(row.bits), np.uint8)
    if not bits.any():
        return None

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted = np.unpackbits(bits, bitorder="little").astype(bool)
        for batch in batches:
            for run in blocks(batch):
                scan = Scan(run.column("text"), fold=True)
                pairs = contexts(scan)[np.repeat(scan.n_words > 0, scan.n_words + 1)]
                hashes, times = np.unique(pairs[wanted[(pairs >> np.uint64(64 - FILTER_BITS)).astype(np.int64)]], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(hashes.view(np.int64)), pa.array(times)], names=["context", "n"])

    seen = docs.select("text").mapInArrow(count, "context long, n long").groupBy("context").agg(F.sum("n").alias("total"))
    patterns = materialize(patterns.join(seen, "context"), "pattern-counts")
    seeded = clues.where("kind is not null").select("instance", "kind").distinct().withColumn("trust", F.lit(1.0))
    met = materialize(clues.join(patterns, "context", "left_semi").groupBy("context", "instance").count(), "pattern-graph")
    trust = seeded
    for _ in range(ROUNDS):
        led = met.join(trust, "instance").groupBy("context", "kind").agg(F.sum(F.col("count") * F.col("trust")).alias("led"))
        scores = materialize(led.join(patterns, "context").select("context", "kind", F.least(F.lit(1.0), F.col("led") / F.col("total")).alias("pattern_trust")), "pattern-trust")
        doubt = F.exp(F.sum(F.log(1 - F.least("pattern_trust", F.lit(0.999999)))))
        vouched = met.join(scores, "context").groupBy("instance", "kind").agg((1 - doubt).alias("trust"))
        trust = materialize(vouched.join(seeded, ["instance", "kind"], "left_anti").unionByName(seeded), "identifier-trust")
    best = trust.where(F.col("trust") >= MIN_TRUST).groupBy("instance").agg(F.max(F.struct("trust", (-F.col("kind")).alias("first")))["first"].alias("first"))
    trusted = scores.where(F.col("pattern_trust") >= MIN_PATTERN_TRUST).select("context", (-F.col("kind")).alias("first"))
    new = clues.where("kind is null").drop("kind").join(best, "instance").join(trusted, ["context", "first"])
    return new.select("row", "doc_id", "print", "start", (-F.col("first")).cast("int").alias("kind"), "end")


def find(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``base`` (identifiers of the fixed forms) and ``spans`` (these and what patterns reveal) for every row of ``docs``.

    Both are arrays of ``start``, ``kind`` (its number in ``KINDS``) and
    ``end``, in code points, by start and kind. A null text has none.
    """
    found = occurrences(docs)
    extra = discovered(docs, found)
    base = F.sort_array("spans").alias("base")
    if extra is None:
        return found.select("doc_id", base, F.sort_array("spans").alias("spans"))
    more = extra.groupBy("row").agg(F.collect_set(F.struct("start", "kind", "end")).alias("more"))
    every = F.when(F.col("more").isNull(), F.col("spans")).otherwise(F.concat("spans", "more"))
    return found.join(more, "row", "left").select("doc_id", base, F.sort_array(every).alias("spans"))


def listed(spans: str) -> Column:
    """Spans as text: ``kind:start:end``, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", names[x["kind"]], x["start"], x["end"])), ",")


def redact(docs: DataFrame) -> DataFrame:
    """``docs`` with each identifier in ``text`` replaced by its kind, as in ``[EMAIL]``; other columns, rows and null texts stay as they are."""
    extra = discovered(docs, occurrences(docs))
    if extra is None:
        return docs.withColumn("text", _replace(F.col("text"), F.lit(None).cast("array<struct<start: long, kind: int, end: long>>")))
    # Documents that share an id keep apart by their texts; equal texts of one id have equal identifiers.
    more = extra.groupBy(F.col("doc_id").alias("of"), "print").agg(F.collect_set(F.struct("start", "kind", "end")).alias("more"))
    same = F.col("docs.doc_id").eqNullSafe(F.col("extra.of")) & (F.xxhash64("docs.text") == F.col("extra.print"))
    joined = docs.alias("docs").join(more.alias("extra"), same, "left")
    return joined.select(*(_replace(F.col("docs.text"), F.col("extra.more")).alias(c) if c == "text" else F.col(f"docs.`{c}`") for c in docs.columns))


def _replace(text: Column, more: Column) -> Column:
    @arrow_udf("string")
    def clean(texts: pa.Array, further: pa.Array) -> pa.Array:
        out, at = [], 0
        for part in runs(texts):
            marked = set(_may_hold(part).tolist())
            if not marked:
                out.append(part)
            else:
                more_of = further.slice(at, len(part)).to_pylist()
                out.append(pa.array([_masked(t, more_of[i]) if i in marked else t for i, t in enumerate(part.to_pylist())], pa.string()))
            at += len(part)
        return pa.concat_arrays([x.cast(pa.string()) for x in out])

    return clean(text, more)


def _masked(text: str, more: list[dict] | None) -> str:
    parts, done = [], 0
    for start, kind, end in sorted([*usual(text), *((x["start"], x["kind"], x["end"]) for x in more or ())]):
        if start >= done:
            parts += [text[done:start], f"[{KINDS[kind].upper()}]"]
        done = max(done, end)
    return "".join([*parts, text[done:]])
