"""The five pipelines return rows that obey their laws."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from cohortrisk.operators import split
from cohortrisk.plans import jobs, models, publishing, splits, streams
from cohortrisk.workspace import published


def _label_counts(spark, folder):
    return split.stratum_counts(splits.keyed_records(spark, folder), F.col("label"))


def test_forest_jobs(spark, sf001):
    counts = _label_counts(spark, sf001)
    n = sum(counts.values())
    test = splits.random_parts(splits.keyed_records(spark, sf001)).where("split = 'test'")
    test_counts = split.stratum_counts(test, F.col("label"))
    majority = max(test_counts.values()) / sum(test_counts.values())
    for job in (jobs.spark_forest_job, jobs.notebook_forest_job):
        row = job(spark, sf001).collect()[0]
        assert row["rows_definite"] == n
        assert row["train_rows"] + row["test_rows"] == n
        assert row["test_rows"] == sum(test_counts.values())
        assert abs(row["test_rows"] - 0.2 * n) <= 2 * math.sqrt(n)
        assert row["test_accuracy"] >= majority - 0.01


def test_balanced_forest_job(spark, sf001):
    counts = _label_counts(spark, sf001)
    q_test, q_val, _ = split.three_way_sizes(counts)
    rows = {r["split"]: r for r in jobs.balanced_forest_job(spark, sf001).collect()}
    assert set(rows) == {"validation", "test"}
    assert rows["test"]["rows"] == sum(q_test.values())
    assert rows["validation"]["rows"] == sum(q_val.values())
    assert rows["test"]["positive_recall"] >= 0.5


def test_forest_job_stores_every_step(spark, sf001, scratch):
    out = f"{scratch}/notebook"
    result = jobs.notebook_forest_job(spark, sf001, out).first()
    out = published(spark, out)
    assert spark.read.parquet(f"{out}/preview").count() == 5
    report = spark.read.parquet(f"{out}/summary")
    assert {r["section"] for r in report.select("section").distinct().collect()} == {"total", "outcome", "prevalence", "age"}
    assert report.where("section = 'total'").first()["n"] == result["rows_definite"] == result["train_rows"] + result["test_rows"]
    assert models.load_model(spark, f"{out}/model").stages[-1].getNumTrees == 100


def test_forest_stream_goes_on_where_it_stopped(spark, sf001, scratch):
    folder, out = f"{scratch}/landing", f"{scratch}/stream"
    spark.read.parquet(f"{sf001}/test_records.parquet").write.parquet(f"{folder}/test_records.parquet")
    requests = spark.read.parquet(f"{sf001}/symptom_requests.parquet")
    requests.limit(10).write.parquet(f"{folder}/symptom_requests.parquet")
    first = streams.forest_score_stream(spark, f"file://{folder}", out).count()
    requests.limit(7).write.mode("append").parquet(f"{folder}/symptom_requests.parquet")
    assert (first, streams.forest_score_stream(spark, f"file://{folder}", out).count()) == (10, 17)


def test_published_run_replaces_all_outputs_at_once(spark, sf001, scratch, monkeypatch):
    out = f"{scratch}/published"
    assert published(spark, out) is None
    first, second = ({r.output: r for r in publishing.published_run_job(spark, sf001, out).collect()} for _ in range(2))
    assert {x: r.rows for x, r in first.items()} == {x: r.rows for x, r in second.items()}
    assert all(r.path.startswith(published(spark, out)) and r.path != first[x].path for x, r in second.items())
    assert all(spark.read.parquet(r.path).count() == r.rows for x, r in second.items() if x != "model")
    assert second["encoded_records"].rows + second["quarantine"].rows == spark.read.parquet(f"{sf001}/test_records.parquet").count()
    assert second["request_scores"].rows == spark.read.parquet(f"{sf001}/symptom_requests.parquet").count()
    current = published(spark, out)
    monkeypatch.setattr(publishing.models, "trained_forest", lambda *_: 1 / 0)
    with pytest.raises(ZeroDivisionError):
        publishing.published_run_job(spark, sf001, out)
    assert published(spark, out) == current
