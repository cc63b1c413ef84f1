"""The whole corpus pipeline on a few made-up documents with known fates, and on empty tables."""

from __future__ import annotations

import random

import corpus_pipeline
from cohortrisk.llm.quality_rules import MIN_WORDS


def test_pipeline_on_made_up_documents(spark, scratch):
    """Short texts go, one of each group of copies stays, identifiers are masked, and all that is left is packed."""
    rng = random.Random(1)
    words = [f"w{chr(97 + i % 26)}{chr(97 + i // 26)}" for i in range(600)]
    texts = [" ".join(rng.choices(words, k=2 * MIN_WORDS)) for _ in range(12)]
    texts[3] += " write to someone@site.example"
    docs = [(i, t, "en", f"s{i % 2}", len(t or "")) for i, t in enumerate([*texts, texts[0], texts[0] + " again", "too short", None])]
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    spark.createDataFrame(docs, schema).write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    rows, seen = spark.read.parquet(f"{scratch}/documents.parquet"), []
    for _, stage in corpus_pipeline.STAGES[:3]:
        rows = stage(spark, rows, scratch)
        assert rows.columns == schema.replace(" long", "").replace(" string", "").split(", ")
        seen.append(sorted(r.doc_id for r in rows.collect()))
    assert seen == [[*range(14)], [*range(12)], [*range(12)]]
    assert rows.where("doc_id = 3").first().text == texts[3].replace("someone@site.example", "[EMAIL]")
    packed = corpus_pipeline.run(spark, scratch).collect()
    assert {r.doc_id for r in packed} <= {*range(12)} and sum(r.length for r in packed) > 0


def test_pipeline_on_empty_tables(spark, scratch):
    spark.createDataFrame([], "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    assert corpus_pipeline.run(spark, scratch).count() == 0
