"""Mixing sources to target weights along a curriculum.

Each source has a weight that changes while training runs, in a straight line
from ``weight_start`` to ``weight_end``. Its mean weight decides how many words
the source gives in all; the line decides when. A source's documents stand in
a seeded random order. The integral of the weight over time is the source's
demand so far, so a document whose words begin at some share of the source's
total is due when the demand reaches that share: the inverse of the integral.
Sorting all documents by that position gives the training order.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import StringType

from ..workspace import materialize
from .ordering import running_total
from .textscan import Scan, blocks


def word_counts(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``source`` and ``size``, the number of words of each whole text (null: 0)."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for run in blocks(batch):
                sizes = pa.array(Scan(run.column("text")).n_words.astype(np.int64))
                yield pa.RecordBatch.from_arrays([run.column("doc_id"), run.column("source"), sizes], names=["doc_id", "source", "size"])

    return docs.select("doc_id", "source", "text").mapInArrow(count, "doc_id long, source string, size long")


def cycled_weights(sizes: DataFrame, cycle: tuple[tuple[float, float], ...]) -> DataFrame:
    """One row per source with its ``source_size`` and the next weights of ``cycle``, sources by code point, null last."""
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size")).withColumn("one", F.lit(1).cast("long"))
    ranked = running_total(sources, [F.col("source").asc_nulls_last()], "one", "source-ranks")
    weights = [F.array(*(F.lit(float(x)) for x in side)) for side in zip(*cycle)]
    turn = (F.col("before") % len(cycle)).cast("int")
    return ranked.select("source", "source_size", weights[0][turn].alias("weight_start"), weights[1][turn].alias("weight_end"))


def source_targets(sources: DataFrame, share: float, max_repeats: float) -> DataFrame:
    """Add ``target``: the words each source gives.

    All sources together give ``share`` of their size, by mean weight, but none
    more than ``max_repeats`` times its own size; what a full source leaves is
    shared by the others by weight, until none is above.
    """
    weight, limit = (F.col("weight_start") + F.col("weight_end")) / 2, F.col("source_size") * float(max_repeats)
    rate = 0.0
    while True:
        full = weight * rate > limit
        now = sources.agg(
            F.sum("source_size").alias("size"), F.sum(F.when(full, limit).otherwise(0.0)).alias("full"), F.sum(F.when(full, 0.0).otherwise(weight)).alias("open")
        ).first()
        if not now["open"]:
            break
        raised = (float(now["size"]) * share - now["full"]) / now["open"]
        if raised <= rate * (1 + 1e-12):
            break
        rate = raised
    return sources.withColumn("target", F.least(weight * rate, limit))


def mix(sizes: DataFrame, sources: DataFrame, seed: int, max_repeats: int) -> DataFrame:
    """How much of each document the mix takes, and when.

    ``sizes`` has ``doc_id``, ``source``, ``size``; ``sources`` the targets. The
    result has, besides, ``taken`` (words, repeats counted; the document at
    which a source reaches its target is cut there) and ``passes``: for each
    time the document is used, the words taken and the ``position`` in
    training, from 0 to 1. Documents without words, and those beyond their
    source's target, take 0 and have no passes.
    """
    draw = F.xxhash64(F.lit(seed), "doc_id")
    ordered = running_total(sizes, [F.col("source").asc_nulls_last(), draw, F.col("doc_id")], "size", "mix-order")
    # `before` runs over all sources; a source's own count starts at its first document.
    firsts = ordered.groupBy("source").agg(F.min("before").alias("first"))
    plan = materialize(sources.join(firsts, sources.source.eqNullSafe(firsts.source)).drop(firsts.source), "mix-targets").withColumnRenamed("source", "of")
    rows = ordered.join(plan, ordered.source.eqNullSafe(F.col("of"))).withColumn("own", F.col("before") - F.col("first"))
    goal = F.round("target").cast("long")

    def one_pass(i: int) -> Column:
        begin = F.col("own") + F.col("source_size") * i
        words = F.greatest(F.lit(0).cast("long"), F.least(F.col("size"), goal - begin))
        return F.struct(words.alias("words"), due(F.try_divide(begin, F.col("target"))).alias("position"))

    passes = F.filter(F.array(*(one_pass(i) for i in range(max_repeats))), lambda p: p["words"] > 0)
    taken = F.aggregate("passes", F.lit(0).cast("long"), lambda total, p: total + p["words"])
    return rows.withColumn("passes", passes).select("doc_id", "source", "size", "source_size", "target", taken.alias("taken"), "passes")


def due(share: Column) -> Column:
    """The time at which a source's demand reaches ``share`` of its total: the inverse of the weight line's integral."""
    a, b = F.col("weight_start"), F.col("weight_end")
    return F.coalesce(F.try_divide(share * (a + b), a + F.sqrt(a * a + (b * b - a * a) * F.least(share, F.lit(1.0)))), F.lit(0.0))


def curriculum(docs: DataFrame, mixed: DataFrame) -> DataFrame:
    """``docs`` as the mix uses them, in training order: a row for each pass, its text cut to the words taken.

    ``mixed`` is the result of :func:`mix` over the same documents. Only the
    document at which a source reaches its target is cut. Rows that share a
    ``doc_id``, or have none, each come as often as all of them together are
    taken.
    """
    passes = mixed.where("taken > 0").select("doc_id", "size", F.explode("passes").alias("use")).alias("mix")
    used = docs.alias("docs").join(passes, F.col("docs.doc_id").eqNullSafe(F.col("mix.doc_id")))
    text = first_words(F.col("docs.text"), F.when(F.col("mix.use.words") < F.col("mix.size"), F.col("mix.use.words")))
    columns = [text.alias(c) if c == "text" else F.col(f"docs.`{c}`") for c in docs.columns]
    order = [F.col("position"), F.col("own.doc_id")]
    due_rows = used.select(F.struct(*columns).alias("own"), F.col("mix.use.position").alias("position"))
    return due_rows.repartitionByRange(*order).sortWithinPartitions(*order).select("own.*")


@arrow_udf(StringType())
def first_words(texts: pa.Array, words: pa.Array) -> pa.Array:
    """The head of each text up to its n-th word; the whole text where n is null."""
    out, cut = texts.to_pylist(), words.to_pylist()
    for i, n in enumerate(cut):
        if n is not None:
            scan = Scan(texts[i : i + 1])
            out[i] = scan.data[: scan.end[n - 1]].tobytes().decode()
    return pa.array(out, pa.string())
