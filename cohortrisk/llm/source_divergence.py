"""How far the sources of a corpus differ in their words, language by language.

Copies of a text say the same words again and again, so texts are collapsed
first: each distinct text of a language is read once, with the number of its
copies in each source, and its word counts are added that many times.

Each language keeps the terms that enough of its documents use. A source's share
of a term, in billionths and smoothed so that none is zero, is ``p``; two shares
differ by ``(p - q)^2 / (p + q)``. Shares and differences are whole numbers, so
results are exact. Most terms are missing from most sources, and all missing terms of
a source have one share. So pairs of sources are compared term by term only
where both have the term; what one has alone is added by its distinct shares,
and what neither has by its number.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..workspace import materialize
from .textscan import NOT_LETTER, Scan, blocks

#: Documents of a language that must use a term, and the telling terms listed for each source.
MIN_DOCS, TOP_TERMS = 10, 10
#: Bytes of text whose counts are added up before they leave a task.
PART_BYTES = 1 << 22
#: Rows of term and source handled at once while a text's counts are given to its sources.
PART_ENTRIES = 1 << 20

#: The same result stated for DuckDB over the table ``documents``.
SOURCE_DIVERGENCE_SQL = r"""
WITH docs AS (
  SELECT row_number() OVER () AS id, coalesce(lang, '') AS lang, coalesce(source, '') AS source,
    regexp_extract_all(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x00-\x40\x5B-\x60\x7B-\x7F]+') AS words
  FROM documents),
used AS (SELECT id, lang, source, unnest(words) AS term FROM docs),
kept AS (SELECT lang, term FROM used GROUP BY ALL HAVING count(DISTINCT id) >= 10),
sizes AS (SELECT lang, count(*) AS v FROM kept GROUP BY ALL),
groups AS (SELECT lang, source FROM docs GROUP BY ALL),
counts AS (
  SELECT lang, source, term, count(u.id) AS n FROM groups JOIN kept USING (lang) LEFT JOIN used u USING (lang, source, term) GROUP BY ALL),
shares AS (
  SELECT lang, source, term, n, 1 + (1000000000 * (n + 2)::HUGEINT) // (sum(n) OVER (PARTITION BY lang, source) + 2 * v)::HUGEINT AS p
  FROM counts JOIN sizes USING (lang)),
whole AS (
  SELECT lang, term, 1 + (1000000000 * (sum(n) + 2)::HUGEINT) // (sum(sum(n)) OVER (PARTITION BY lang) + 2 * any_value(v))::HUGEINT AS q
  FROM counts JOIN sizes USING (lang) GROUP BY lang, term),
found AS (
  SELECT a.lang, a.source, 'pair' AS part, b.source AS item, coalesce(sum((x.p - y.p) * (x.p - y.p) // (x.p + y.p)), 0)::BIGINT AS value
  FROM groups a JOIN groups b ON a.lang = b.lang AND a.source <> b.source
  LEFT JOIN shares x ON x.lang = a.lang AND x.source = a.source LEFT JOIN shares y ON y.lang = b.lang AND y.source = b.source AND y.term = x.term
  GROUP BY ALL
  UNION ALL
  SELECT lang, source, 'term', term, ((p - q) * (p - q) // (p + q))::BIGINT FROM shares JOIN whole USING (lang, term) WHERE n > 0 AND p > q)
SELECT lang, source, part, item, value, (row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item))::INTEGER AS rank
FROM found QUALIFY part = 'pair' OR rank <= 10
"""


def distinct_texts(docs: DataFrame) -> DataFrame:
    """``lang``, ``text`` and ``copies`` (an array of ``source`` and ``n``), one row for each distinct text of a language."""
    keyed = docs.withColumn("key", F.md5("text"))
    # Copies are counted without their texts, so that a text in a third of all documents costs no more than others.
    copies = keyed.groupBy("lang", "key", "source").agg(F.count("*").alias("n"))
    by_text = copies.groupBy("lang", "key").agg(F.collect_list(F.struct("source", "n")).alias("copies"))
    texts = keyed.groupBy("lang", "key").agg(F.any_value("text").alias("text"))
    return texts.join(by_text, ["lang", "key"]).select("lang", "text", "copies")


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of each term in each source, added up over some texts at a time."""
    for batch in batches:
        for run in blocks(batch, max_bytes=PART_BYTES):
            scan = Scan(run.column("text"), fold=True, apart=NOT_LETTER)
            if not len(scan.start):
                continue
            _, first, term = np.unique(scan.words(), return_index=True, return_inverse=True)
            entry, times = np.unique(scan.row * len(first) + term, return_counts=True)
            row, term = entry // len(first), entry % len(first)
            copies = run.column("copies")
            n_sources = copies.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
            begin, flat = np.cumsum(n_sources) - n_sources, copies.flatten()
            sources, n = flat.field("source").dictionary_encode(), flat.field("n").to_numpy(zero_copy_only=False)
            langs = run.column("lang").dictionary_encode()
            lang, source = (x.indices.to_numpy(zero_copy_only=False).astype(np.int64) for x in (langs, sources))
            n_terms, n_names = len(first), len(sources.dictionary)
            ends = np.cumsum(n_sources[row])
            at = 0
            while at < len(row):
                to = max(at + 1, int(np.searchsorted(ends, (ends[at - 1] if at else 0) + PART_ENTRIES, "right")))
                size = n_sources[row[at:to]]
                own = np.repeat(np.arange(at, to), size)
                place = begin[row[own]] + np.arange(len(own)) - np.repeat(np.cumsum(size) - size, size)
                key, back = np.unique((lang[row[own]] * n_names + source[place]) * n_terms + term[own], return_inverse=True)
                docs, count = np.zeros(len(key), np.int64), np.zeros(len(key), np.int64)
                np.add.at(docs, back, n[place])
                np.add.at(count, back, n[place] * times[own])
                group = key // n_terms
                columns = [langs.dictionary.take(pa.array(group // n_names)), sources.dictionary.take(pa.array(group % n_names)), scan.strings(first[key % n_terms])]
                yield pa.RecordBatch.from_arrays([*(x.cast(pa.string()) for x in columns), pa.array(docs), pa.array(count)], names=["lang", "source", "term", "docs", "n"])
                at = to


def term_counts(docs: DataFrame) -> DataFrame:
    """``lang``, ``source``, ``term``, ``docs`` (documents that use it) and ``n`` (its occurrences)."""
    found = distinct_texts(docs).mapInArrow(_counted, "lang string, source string, term string, docs long, n long")
    return found.groupBy("lang", "source", "term").agg(F.sum("docs").alias("docs"), F.sum("n").alias("n"))


def share(n: str, total: str, terms: str) -> Column:
    """A smoothed share in billionths; null where the language keeps no term."""
    return F.expr(f"cast(1 + (cast(1000000000 as decimal(12, 0)) * ({n} + 2)) div nullif({total} + 2 * {terms}, 0) as bigint)")


def difference(p: str, q: str) -> str:
    return f"(({p} - {q}) * ({p} - {q}) div ({p} + {q}))"


def divergence(docs: DataFrame, min_docs: int = MIN_DOCS, top_terms: int = TOP_TERMS) -> DataFrame:
    """How each source differs from the others of its language, and by which terms it differs from the language as a whole.

    ``docs`` has ``text``, ``lang`` and ``source``, null ones read as empty; other
    columns are ignored. The result has ``lang``, ``source``, ``part``, ``item``,
    ``value`` and ``rank``: with part ``pair``, a row for each other source,
    furthest first; with part ``term``, the ``top_terms`` terms that the source
    overuses most. A source without terms is compared too. Words are runs of letters.
    """
    docs = docs.select(*(F.coalesce(x, F.lit("")).alias(x) for x in ("lang", "source", "text")))
    counts = materialize(term_counts(docs), "term-counts")
    whole = counts.groupBy("lang", "term").agg(F.sum("docs").alias("docs"), F.sum("n").alias("lang_n")).where(F.col("docs") >= min_docs).drop("docs")
    whole = materialize(whole, "kept-terms")
    langs = whole.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("lang_n").alias("lang_total"))
    kept = counts.join(whole, ["lang", "term"])
    totals = kept.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    groups = docs.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").join(langs, "lang", "left")
    groups = materialize(groups.fillna(0).withColumn("absent", share("0", "total", "terms")), "source-totals")

    shares = kept.join(groups, ["lang", "source"]).withColumns({"p": share("n", "total", "terms"), "q": share("lang_n", "lang_total", "terms")})
    shares = materialize(shares.select("lang", "source", "term", "p", "q", "absent"), "term-shares")
    return _ranked(_pairs(groups, shares), "pair").unionByName(_ranked(_telling_terms(shares), "term", top_terms))


def _pairs(groups: DataFrame, shares: DataFrame) -> DataFrame:
    """``lang``, ``source``, ``item`` and ``value``: the summed difference of every two sources of a language over all kept terms."""
    others = groups.select("lang", F.col("source").alias("item"), F.col("absent").alias("other_absent"))
    two = groups.join(others, "lang").where("source <> item")
    neither = two.select("lang", "source", "item", F.expr(f"coalesce(terms * {difference('absent', 'other_absent')}, 0)").alias("value"))

    alone = shares.groupBy("lang", "source", "absent", "p").agg(F.count("*").alias("times")).join(others, "lang").where("source <> item")
    alone = alone.select("lang", "source", "item", F.expr(f"times * ({difference('p', 'other_absent')} - {difference('absent', 'other_absent')})").alias("value"))
    alone = alone.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))

    a, b = (shares.select("lang", "term", F.col("source").alias(s), F.col("p").alias(p), F.col("absent").alias(z)) for s, p, z in (("source", "p", "y"), ("item", "q", "z")))
    more = f"{difference('p', 'q')} - {difference('p', 'z')} - {difference('y', 'q')} + {difference('y', 'z')}"
    both = a.join(b, ["lang", "term"]).where("source < item").groupBy("lang", "source", "item").agg(F.sum(F.expr(more)).alias("value"))

    swapped = F.explode(F.array(F.struct("source", "item"), F.struct(F.col("item").alias("source"), F.col("source").alias("item")))).alias("x")
    either = alone.unionByName(both).select("lang", swapped, "value").select("lang", "x.*", "value")
    return neither.unionByName(either).groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))


def _telling_terms(shares: DataFrame) -> DataFrame:
    return shares.where("p > q").select("lang", "source", F.col("term").alias("item"), F.expr(difference("p", "q")).alias("value"))


def _ranked(rows: DataFrame, part: str, most: int | None = None) -> DataFrame:
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    ranked = rows.select("lang", "source", F.lit(part).alias("part"), "item", "value", F.row_number().over(order).alias("rank"))
    return ranked if most is None else ranked.where(F.col("rank") <= most)
