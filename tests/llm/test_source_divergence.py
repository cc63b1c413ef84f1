"""Differences between sources against the same result in SQL."""

from __future__ import annotations

import os
import random

import pytest

from cohortrisk.llm.source_divergence import SOURCE_DIVERGENCE_SQL, divergence, term_counts
from tests.llm.corpus_sql import sql_rows


def rows(df) -> list[tuple]:
    return sorted(map(tuple, df.collect()), key=repr)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_equals_sql(spark, folder):
    path = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    assert rows(divergence(spark.read.parquet(f"{path}/documents.parquet"))) == sql_rows(path, SOURCE_DIVERGENCE_SQL, "documents")


def test_made_up_corpus_equals_sql(spark, scratch):
    """Copies across sources, sources without words, a language without kept terms, nulls, and a column of a clashing name."""
    rng = random.Random(13)
    texts = [" ".join(rng.choices(["Ant", "bee", "CAT", "dög", "élan", "x1y", "Übel"], k=rng.randint(0, 9))) for _ in range(25)]
    docs = [(rng.choice(texts), rng.choice(["en", None]), rng.choice(["a", "b", "c", None]), i) for i in range(400)]
    docs += [(None, "en", "quiet", 1), ("123 !", "", "signs", 2), ("one two", "xx", "a", 3), ("three", "xx", "b", 4), ("alone", "yy", "a", 5)]
    spark.createDataFrame(docs, "text string, lang string, source string, term long").write.parquet(f"{scratch}/documents.parquet")
    found = rows(divergence(spark.read.parquet(f"{scratch}/documents.parquet")))
    assert found == sql_rows(scratch, SOURCE_DIVERGENCE_SQL, "documents")
    assert ("en", "quiet", "pair") in {x[:3] for x in found} and ("xx", "a", "pair", "b", 0, 1) in found


def test_copies_count_as_often_as_they_occur(spark):
    docs = spark.createDataFrame([("de", s, "Eins zwei EINS") for s in "aab"], "lang string, source string, text string")
    assert rows(term_counts(docs)) == [("de", "a", "eins", 2, 4), ("de", "a", "zwei", 2, 2), ("de", "b", "eins", 1, 2), ("de", "b", "zwei", 1, 1)]


def test_empty_table(spark):
    assert divergence(spark.createDataFrame([], "text string, lang string, source string")).count() == 0
