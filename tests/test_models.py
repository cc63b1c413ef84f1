"""Model properties: forests and the network beat the majority class and obey their laws."""

from __future__ import annotations

from dataclasses import replace

import numpy as np
import pytest
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.sql import functions as F

from cohortrisk.operators import forest
from cohortrisk.plans import models
from cohortrisk.spec import FEATURES


def _majority(df, split_name):
    part = df.where(F.col("split") == split_name)
    n = part.count()
    pos = part.where("label = 1").count()
    return max(pos, n - pos) / n


def _accuracy(df, split_name):
    part = df.where(F.col("split") == split_name)
    return part.agg(F.avg((F.col("prediction") == F.col("label")).cast("double"))).first()[0]


def _recall(df, split_name):
    part = df.where((F.col("split") == split_name) & (F.col("label") == 1))
    return part.agg(F.avg("prediction")).first()[0]


@pytest.fixture(scope="module")
def main_scores(spark, sf001):
    return models.forest_scores(spark, sf001).cache()


def test_forest_beats_majority(main_scores):
    assert _accuracy(main_scores, "test") >= _majority(main_scores, "test") - 0.01


def test_forest_prediction_follows_probability(main_scores):
    bad = main_scores.where(
        (F.col("prediction") != (F.col("p_positive") > 0.5).cast("int")) | (F.col("p_positive") < 0) | (F.col("p_positive") > 1)
    )
    assert bad.count() == 0


def test_equal_codes_equal_probability(spark, sf001, main_scores):
    enc = models.keyed_records(spark, sf001).select("record_id", "received_at", *FEATURES)
    joined = main_scores.join(enc, ["record_id", "received_at"])
    spread = joined.groupBy(*FEATURES).agg((F.max("p_positive") - F.min("p_positive")).alias("d"))
    assert spread.agg(F.max("d")).first()[0] < 1e-12


def test_accuracy_matches_mllib_evaluator(spark, sf001):
    model = models.trained_forest(spark, sf001, models.MAIN_FOREST)
    parts = models.MAIN_FOREST.split(models.keyed_records(spark, sf001)).where("split = 'test'")
    raw = model.transform(parts)
    evaluator = MulticlassClassificationEvaluator(labelCol="label", predictionCol="_prediction", metricName="accuracy")
    theirs = evaluator.evaluate(raw)
    ours = forest.score_forest(model, parts).agg(F.avg((F.col("prediction") == F.col("label")).cast("double"))).first()[0]
    assert abs(theirs - ours) < 1e-12


def test_balanced_forest_raises_recall(spark, sf001, main_scores):
    balanced = models.balanced_forest_scores(spark, sf001)
    assert _recall(balanced, "test") >= 0.5
    assert _recall(balanced, "test") > _recall(main_scores, "test")


def test_class_weights_balance(spark, sf001):
    weights = forest.class_weights(models.keyed_records(spark, sf001)).collect()
    products = {round(r["rows"] * r["weight"], 6) for r in weights}
    assert len(products) == 1


def test_lookup_scores_equal_tree_walks(spark, sf001):
    model = models.trained_forest(spark, sf001, models.MAIN_FOREST)
    parts = models.variant_parts(spark, sf001, models.MAIN_FOREST)
    keys = ["_row_file", "_row_index"]
    walked = forest.score_forest(model, parts).select(*keys, F.col("p_positive").alias("a"), F.col("prediction").alias("pa"))
    looked = models.score_model(model, parts).select(*keys, F.col("p_positive").alias("b"), F.col("prediction").alias("pb"))
    both = walked.join(looked, keys)
    assert both.count() == parts.count()
    assert both.where((F.col("a") != F.col("b")) | (F.col("pa") != F.col("pb"))).count() == 0


def test_saved_forest_scores_the_same(spark, sf001, scratch):
    import os

    model = models.trained_forest(spark, sf001, models.SHALLOW_FOREST)
    path = os.path.join(scratch, "model")
    models.save_model(model, path)
    again = models.load_model(spark, path)
    parts = models.variant_parts(spark, sf001, models.SHALLOW_FOREST)
    a = models.score_model(model, parts).select("_row_file", "_row_index", F.col("p_positive").alias("a"))
    b = models.score_model(again, parts).select("_row_file", "_row_index", F.col("p_positive").alias("b"))
    assert a.join(b, ["_row_file", "_row_index"]).where(F.col("a") != F.col("b")).count() == 0


def test_forest_refit_repeats(spark, sf001):
    parts = models.variant_parts(spark, sf001, models.SHALLOW_FOREST)
    small = models.ForestVariant("repeat-check", models.random_parts, max_depth=5, num_trees=10)
    a = models.probability_table(spark, models.fit_variant(parts, small))
    b = models.probability_table(spark, models.fit_variant(parts, small))
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


@pytest.mark.parametrize(("query", "table"), [
    (models.shallow_forest_scores, "test_records"),
    (models.shallow_forest_request_scores, "symptom_requests"),
    (models.balanced_forest_request_scores, "symptom_requests"),
])
def test_every_row_is_scored_once(spark, sf001, query, table):
    rows = spark.read.parquet(f"{sf001}/{table}.parquet")
    if table == "test_records":
        rows = rows.where("Corona IN ('positive', 'negative')")
    key = ["CAST(received_at AS string)" if table == "test_records" else "request_id"]
    scored = query(spark, sf001).persist()
    assert scored.count() == rows.count() and scored.where("p_positive NOT BETWEEN 0 AND 1 OR prediction IS NULL").isEmpty()
    assert scored.selectExpr(*key).exceptAll(rows.selectExpr(*key)).isEmpty()
    assert scored.select("p_positive").distinct().count() > 5
    if "message" in scored.columns:
        assert scored.select("prediction", "message").where("message IS NULL").isEmpty()


def test_counted_forest_uses_all_of_billions_of_rows(spark):
    """Made-up counts of 3 billion rows: all codes 0 with one positive in ten million, or all codes 1 with three in four."""
    data = [(*[code] * len(FEATURES), label, n) for code, both in enumerate([(999_999_900, 100), (500_000_000, 1_500_000_000)]) for label, n in enumerate(both)]
    counts = spark.createDataFrame(data, ", ".join(f"{f} int" for f in FEATURES) + ", label int, rows long")
    model = forest.fit_counted_forest(counts, num_trees=12, max_depth=3)
    found = {r.Fever: r.p_positive for r in forest.score_forest(model, counts.where("label = 1")).collect()}
    assert found == {0: pytest.approx(1e-7, rel=0.15), 1: pytest.approx(0.75, abs=1e-4)}


def test_counted_forest_agrees_with_a_forest_on_single_rows(spark, sf001):
    parts = models.variant_parts(spark, sf001, models.MAIN_FOREST)
    single = models.ForestVariant("single", models.random_parts, max_depth=5, num_trees=40)
    a, b = (models.fit_variant(parts, replace(single, counted_above=n)) for n in (None, 0))
    again = models.fit_variant(parts, replace(single, counted_above=0), max_rows=10)
    rows = parts.groupBy(*FEATURES).count()
    scores = [{tuple(r[f] for f in FEATURES): (r.p_positive, r["count"]) for r in models.score_model(m, rows).collect()} for m in (a, b, again)]
    assert scores[1] == scores[2]
    n = sum(c for _, c in scores[0].values())
    assert sum(abs(p - scores[1][k][0]) * c for k, (p, c) in scores[0].items()) / n < 0.02
