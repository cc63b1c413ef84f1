"""Benchmark passages in documents against the same result in SQL."""

from __future__ import annotations

import os
import random

import pytest

from cohortrisk.llm import contamination, queries
from tests.llm.corpus_sql import sql_rows


def rows(df) -> list[tuple]:
    return sorted(map(tuple, df.collect()), key=repr)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_equals_sql(spark, folder):
    path = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    found = rows(queries.benchmark_contamination(spark, path))
    assert found == sql_rows(path, contamination.CONTAMINATION_SQL, "documents", "benchmark")
    assert any(x[-1] for x in found) and not all(x[-1] for x in found)


def test_made_up_texts_equal_sql(spark, scratch):
    """Few words, so that windows repeat and overlap; items of every length, repeated ones, and passages at texts' ends."""
    rng = random.Random(12)
    words = ["Ab", "é", "x1", "the", "of", "q"]

    def text(n: int) -> str:
        return "".join(rng.choice(words) + rng.choice([" ", ", ", "\n", "--", "\x7f"]) for _ in range(n))

    items = [text(n) for n in (0, 1, 2, 4, 5, 6, 9, 10, 11, 30, 30, 60)] + [None, "rare word"]
    items = [*items, items[9], items[3].upper()]
    docs = [text(rng.randint(0, 40)).replace("q", rng.choice("qrs")) for _ in range(150)] + [items[9], f"new {items[10]} end", None, "", "!", items[11] * 3, "rare", "rare word"]
    spark.createDataFrame(list(enumerate(items)), "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    spark.createDataFrame([(i, t, 0) for i, t in enumerate(docs)], "doc_id long, text string, length int").write.parquet(f"{scratch}/documents.parquet")
    assert rows(queries.benchmark_contamination(spark, scratch)) == sql_rows(scratch, contamination.CONTAMINATION_SQL, "documents", "benchmark")


def test_only_long_items_leave_chance_meetings_alone(spark):
    # Made-up texts: nine words of the item in a row are no window.
    item = "one two three four five six seven eight nine ten eleven"
    docs = spark.createDataFrame([(1, f"so {item} it is"), (2, "one two three four five six seven eight nine"), (2, item[4:])], "doc_id long, text string")
    items = spark.createDataFrame([(7, item)], "item_id long, text string")
    assert rows(contamination.contaminated(docs, items)) == [(1, 14, 11, [7]), (2, 10, 10, [7]), (2, 9, 0, [])]


def test_empty_tables(spark):
    docs, items = (spark.createDataFrame([(1, "some text")], f"{x} long, text string") for x in ("doc_id", "item_id"))
    assert contamination.contaminated(docs.limit(0), items).count() == 0
    assert rows(contamination.contaminated(docs, items.limit(0))) == [(1, 2, 0, [])]
