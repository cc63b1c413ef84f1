"""Queries whose rows are open, checked against brute-force restatements and their laws."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from cohortrisk.plans import evaluation, records, splits
from cohortrisk.spec import FEATURES


def test_preview_is_a_sub_multiset(spark, odd):
    preview = records.preview_rows(spark, odd)
    encoded = records.encode_records(spark, odd)
    assert preview.count() == min(5, encoded.count())
    assert preview.exceptAll(encoded).count() == 0


def test_train_corr_ranking_matches_pandas(spark, sf001):
    ranking = {r["feature"]: r for r in splits.train_corr_ranking(spark, sf001).collect()}
    train = splits.three_way_parts(splits.keyed_records(spark, sf001)).where("split = 'train'")
    pdf = train.select(*FEATURES, "label").toPandas().astype(float)
    expected = pdf.corr()["label"]
    for feature, value in expected.items():
        got = ranking[feature]["corr"]
        assert (got is None and math.isnan(value)) or abs(got - value) < 1e-9
        assert ranking[feature]["train_rows"] == len(pdf)
    order = sorted(ranking.values(), key=lambda r: r["rank"])
    values = [r["corr"] for r in order if r["corr"] is not None]
    assert values == sorted(values, reverse=True)
    assert ranking["label"]["corr"] == 1.0


def test_accuracy_by_split_averages_to_accuracy(spark, sf001):
    parts = splits.accuracy_by_split(spark, sf001).collect()
    total = sum(r["rows"] for r in parts)
    weighted = sum(r["rows"] * r["accuracy"] for r in parts) / total
    overall = evaluation.accuracy(spark, sf001).first()
    assert total == overall["rows"]
    assert abs(weighted - overall["accuracy"]) < 1e-12


def test_cohort_and_crosstab_laws(spark, odd):
    n = records.row_count(spark, odd).first()["rows"]
    cross = records.feature_outcome_crosstab(spark, odd)
    sums = {r["feature"]: r["s"] for r in cross.groupBy("feature").agg(F.sum("rows").alias("s")).collect()}
    assert set(sums.values()) == {n}
    flags = records.flag_outcome_counts(spark, odd)
    assert {r["s"] for r in flags.groupBy("flag").agg(F.sum("count").alias("s")).collect()} == {n}
    patterns = records.pattern_positivity(spark, odd)
    assert patterns.agg(F.sum("rows")).first()[0] == n
