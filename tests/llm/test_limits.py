"""Corpus operators on texts, tables and labels at the edges: no white space, no rows, no labels, one class, shared ids."""

from __future__ import annotations

import os
import time

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from cohortrisk.llm import curriculum, identifiers, learning, quality_rules, quality_score, queries, toxicity
from cohortrisk.llm.encoder import Encoder

MODELS = [(quality_rules, "quality"), (quality_score, "quality"), (toxicity, "toxic")]


def probabilities(module, model, docs) -> list[float]:
    score = module.verdict("text", model)["probability"] if module is quality_rules else module.score("text", model)
    return [r.p for r in docs.select(score.alias("p")).collect()]


@pytest.mark.parametrize("letter", ["a", "字", "a.", "a-"])
def test_identifier_search_is_linear(letter):
    text = letter * 1_000_000 + " 12345 " + letter * 1_000_000
    started = time.perf_counter()
    assert identifiers.usual(text) == []
    assert [text[a:b] for a, b in identifiers.unusual(text, [])] == ["12345"]
    assert time.perf_counter() - started < 2


def test_encoder_memory_is_bounded():
    encoder = Encoder(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), 7)
    # Made-up words too long to be remembered, and words with a sign that control strings hold.
    batch = pa.array([" ".join(["x" * 100 + str(i), f"<b{i}>", "plain"]) for i in range(50)])
    first = encoder.encode(batch)[0]
    sizes = len(encoder.keys), len(encoder.first), len(encoder.flat)
    for _ in range(1_000):
        again = encoder.encode(batch)[0]
    assert (again == first).all() and (len(encoder.keys), len(encoder.first), len(encoder.flat)) == sizes
    encoder.encode(pa.array(["9" * 1_000_000]))
    assert len(encoder.flat) == sizes[2]


@pytest.mark.parametrize(("module", "label"), MODELS)
def test_models_without_documents_labels_or_a_second_class(spark, module, label):
    docs = spark.createDataFrame([(i, t) for i, t in enumerate([None, "", "one two three", "four five six " * 30])], "doc_id long, text string")
    none = spark.createDataFrame([], f"doc_id long, {label} int")
    unlabelled = spark.createDataFrame([(1, None), (None, 1), (77, 1)], none.schema)
    unheard = 0.25 if module is toxicity else 0.5
    for labels in (none, unlabelled):
        assert probabilities(module, module.fit_model(docs, labels), docs) == pytest.approx([unheard] * 4)
    model = module.fit_model(docs.limit(0), none)
    assert probabilities(module, model, docs.limit(0)) == []
    for value in (0, 1):
        one_class = spark.createDataFrame([(i, value) for i in range(4)], none.schema)
        assert all(0 <= p <= 1 for p in probabilities(module, module.fit_model(docs, one_class), docs))


def test_fitting_takes_fewer_texts_where_they_are_long(spark, monkeypatch):
    monkeypatch.setattr(learning, "MAX_BYTES", 1_000)
    docs = spark.createDataFrame([(i, "x" * (5_000 if i == 3 else 90)) for i in range(40)], "doc_id long, text string")
    labels = docs.select("doc_id", F.lit(1).alias("quality"))
    seen = learning.fit(docs, labels, "quality", lambda texts, y: {"sizes": np.array([len(x) for x in texts.to_pylist()])}, {}, 100)
    assert seen["sizes"].tolist() == [90] * 11


def test_redaction_keeps_documents_of_one_id_apart(spark):
    # Made-up addresses; the last two documents share an id and only one holds an identifier.
    rows = [(i, f"My mail is user{i}@site.example ok") for i in range(9)] + [(20, "my mail is john(at)site4567 ok"), (20, "my dog eats biscuits all day long")]
    out = identifiers.redact(spark.createDataFrame(rows, "doc_id long, text string")).where("doc_id = 20").collect()
    assert sorted(r.text for r in out) == ["my dog eats biscuits all day long", "my mail is [EMAIL] ok"]


def test_training_positions_invert_the_weight_integral(spark, scratch):
    sources = {"a": (2.5, 7.5), "b": (2.0, 2.0), "c": (1.5, 0.5)}
    docs = spark.createDataFrame([(i, "abc"[i % 3], "w " * (i % 7)) for i in range(210)], "doc_id long, source string, text string")
    docs.write.parquet(f"{scratch}/documents.parquet")
    out = queries.source_mix(spark, scratch).collect()
    firsts = [r.passes[0].position if r.passes else 2 for r in out]
    assert firsts == sorted(firsts) and all(sum(p.words for p in r.passes) == r.taken for r in out)
    # A plain recomputation: 150 % of all words by mean weight, at most twice a source's own.
    sizes = {s: sum(i % 7 for i in range(210) if "abc"[i % 3] == s) for s in sources}
    left, want = dict(zip(sources, (5, 2, 1))), {}
    while True:
        rate = (1.5 * sum(sizes.values()) - sum(want.values())) / sum(left.values())
        above = [s for s in left if left[s] * rate > 2 * sizes[s]]
        if not above:
            break
        for s in above:
            want[s] = 2 * sizes[s]
            del left[s]
    want |= {s: w * rate for s, w in left.items()}
    grid = np.linspace(0, 1, 200_001)
    for source, (a, b) in sources.items():
        own = [r for r in out if "abc"[r.doc_id % 3] == source]
        assert own[0].target == pytest.approx(want[source])
        uses = sorted((p.position, p.words) for r in own for p in r.passes)
        demand = np.cumsum(a + (b - a) * grid)
        before = np.cumsum([0, *(w for _, w in uses)])[:-1] / own[0].target
        assert np.interp(before, demand / demand[-1], grid) == pytest.approx([x for x, _ in uses], abs=1e-3)


def test_mix_of_an_empty_table(spark, scratch):
    spark.createDataFrame([], "doc_id long, source string, text string").write.parquet(f"{scratch}/documents.parquet")
    assert queries.source_mix(spark, scratch).count() == 0
    assert curriculum.word_counts(spark.read.parquet(f"{scratch}/documents.parquet")).count() == 0
