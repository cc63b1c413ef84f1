"""Delivery checks and the epidemic curve on a few made-up rows with known answers."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from cohortrisk.operators.quantiles import exact_quantiles
from cohortrisk.plans import monitoring
from cohortrisk.sources.tables import SCHEMAS

DAY = dt.datetime(2020, 6, 1, 12, tzinfo=dt.timezone.utc)  # a Monday


def line(record, outcome, tested=0, received=0, lab="A", **more):
    """A made-up record; days count from ``DAY``."""
    date = None if tested is None else (DAY + dt.timedelta(tested)).date()
    return {"record_id": record, "Corona": outcome, "Test_date": date, "received_at": DAY + dt.timedelta(received), "lab_code": lab, "source_file": f"f{received}", **more}


RECORDS = [
    line(1, "positive", Fever="TRUE"),
    line(1, "positive", Fever="TRUE"),
    line(1, "negative", received=5),
    line(2, "Positive", tested=1, received=95, lab=None),
    line(3, "negative", tested=7, received=6, lab="B"),
    line(4, "negative", tested=None),
    line(4, None, tested=None, received=1),
]
TYPED = [line(3, "positive", received=6, Fever=True), line(5, "positive", received=2)]
# Made-up requests: one sent once, two sent twice, 1.5 and 4 seconds apart.
REQUESTS = [{"request_id": i, "submitted_at": DAY + dt.timedelta(seconds=s)} for i, s in ((1, 0), (2, 0), (2, 1.5), (3, 9), (3, 5))]


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tables"))
    for name, rows in (("test_records", RECORDS), ("typed_test_records", TYPED), ("symptom_requests", REQUESTS)):
        schema = SCHEMAS[name]
        spark.createDataFrame([tuple(r.get(c) for c in schema.names) for r in rows], schema).write.parquet(f"{folder}/{name}.parquet")
    return folder


def rows(df, *columns):
    return {tuple(r) for r in df.select(*columns).collect()}


def test_lab_outcome_counts(spark, tables):
    got = rows(monitoring.lab_outcome_counts(spark, tables), "lab_code", "rows", "definite", "indefinite", "indefinite_share", "row_share")
    assert got == {("A", 5, 4, 1, 0.2, 5 / 7), (None, 1, 0, 1, 1.0, 1 / 7), ("B", 1, 1, 0, 0.0, 1 / 7)}


def test_retest_outcomes(spark, tables):
    got = rows(monitoring.retest_outcomes(spark, tables), "outcome_before", "outcome_after", "later", "pairs", "records", "share")
    assert got == {
        ("positive", "positive", False, 1, 1, 1.0),
        ("positive", "negative", True, 1, 1, 0.5),
        ("negative", "indefinite", True, 1, 1, 0.5),
    }


def test_late_record_profile(spark, tables):
    got = rows(monitoring.late_record_profile(spark, tables), "bucket", "rows", "definite_rows", "source_files", "share")
    assert got == {
        ("clock_error", 1, 1, 1, 1 / 7), ("0-2", 2, 2, 1, 2 / 7), ("3-9", 1, 1, 1, 1 / 7), ("10-29", 0, 0, 0, 0.0),
        ("30-89", 0, 0, 0, 0.0), ("90+", 1, 0, 1, 1 / 7), ("no_test_date", 2, 1, 2, 2 / 7),
    }


def test_request_retry_profile(spark, tables):
    got = rows(monitoring.request_retry_profile(spark, tables), "requests", "request_ids", "median_spread", "p99_spread", "max_spread")
    assert got == {(1, 1, 0.0, 0.0, 0.0), (2, 2, 1.5, 4.0, 4.0)}


def test_lab_turnaround(spark, tables):
    got = rows(monitoring.lab_turnaround(spark, tables), "lab_code", "all_labs", "rows", "clock_errors", "median_hours", "p90_hours", "p99_hours")
    assert got == {("A", False, 3, 0, 12.0, 132.0, 132.0), (None, False, 1, 0, 2268.0, 2268.0, 2268.0), ("B", False, 1, 1, None, None, None), (None, True, 5, 1, 12.0, 2268.0, 2268.0)}


def test_exact_quantiles_of_large_groups(spark):
    """One group has nearly all values; quantiles are occurring values, as in a sorted list."""
    rng = random.Random(5)
    data = [("hot", int(rng.expovariate(1e-9)), rng.randint(1, 3)) for _ in range(5_000)] + [(None, 7, 2), (None, 0, 1), ("zero", 0, 9)]
    found = {r.g: tuple(r)[1:] for r in exact_quantiles(spark.createDataFrame(data, "g string, v long, n long"), "g", "v", "n", (1, 50, 99, 100)).collect()}
    for group in ("hot", None, "zero"):
        every = sorted(v for g, v, n in data if g == group for _ in range(n))
        assert found[group] == tuple(every[-(-len(every) * p // 100) - 1] for p in (1, 50, 99, 100))


def test_wave_boundaries(spark, tables):
    found = [tuple(r) for r in monitoring.wave_boundaries(spark, tables).collect()]
    first, eighth = DAY.date(), DAY.date() + dt.timedelta(7)
    assert found == [(first, first, 1, 3, 2, 2.0), (eighth, eighth, 1, 1, 0, 0.0)]


def test_nowcast_on_made_up_deliveries(spark, scratch):
    """Half of each day's results come at once, the rest two days later."""
    sent = [line(10 * d + i, "positive" if i == 0 else "negative", tested=d, received=d + 2 * (i % 2)) for d in range(10) for i in range(4)]
    schema = SCHEMAS["test_records"]
    spark.createDataFrame([tuple(r.get(c) for c in schema.names) for r in sent], schema).write.parquet(f"{scratch}/test_records.parquet")
    found = [tuple(r)[1:] for r in monitoring.recent_days_nowcast_job(spark, scratch).collect()]
    assert found == [(4, 4.0, 4, 1, 1.0, 1)] * 8 + [(2, 4.0, 4, 1, 1.0, 1)] * 2
    earlier = [tuple(r)[1:4] for r in monitoring.recent_days_nowcast_job(spark, scratch, DAY.date() + dt.timedelta(4)).collect()]
    assert earlier == [(4, 4.0, 4)] * 3 + [(2, 4.0, 4)] * 2


def test_form_drift(spark, tables):
    got = rows(monitoring.form_drift(spark, tables).where("feature in ('Fever', 'Sex', 'all')"), "week", "feature", "requests", "distance")
    week = DAY.date()
    assert {(w, f, n, round(d, 9)) for w, f, n, d in got} == {(week, "Fever", 5, 0.4), (week, "Sex", 5, 0.0), (week, "all", 5, 0.4)}


def test_epidemic_curve(spark, tables):
    got = rows(monitoring.epidemic_curve(spark, tables), "Test_date", "tests", "positives", "positivity", "tests_7d", "positives_7d", "positivity_7d")
    first, eighth = DAY.date(), DAY.date() + dt.timedelta(7)
    assert got == {(first, 3, 2, 2 / 3, 3, 2, 2 / 3), (eighth, 1, 0, 0.0, 1, 0, 0.0), (None, 1, 0, 0.0, None, None, None)}


def test_pattern_risk_drift(spark, tables):
    got = rows(monitoring.pattern_risk_drift(spark, tables), "week", "Fever", "rows", "positives", "positivity", "overall_positivity")
    first, second = DAY.date(), DAY.date() + dt.timedelta(7)
    assert got == {(first, 1, 2, 2, 1.0, 1.0), (first, 0, 1, 0, 0.0, 0.0), (second, 0, 1, 0, 0.0, 0.0), (None, 0, 1, 0, 0.0, 0.0)}


def test_current_cases(spark, tables):
    got = rows(monitoring.current_cases_job(spark, tables), "record_id", "Fever", "label", "lines", "revised")
    assert got == {(1, 0, 0, 3, True), (3, 1, 1, 2, True), (4, 0, 0, 2, False), (5, 0, 1, 1, False)}


def test_turnaround_sends_no_single_delays_through_a_shuffle(spark, sf001, monkeypatch):
    """Delays are nearly all different, so tables grouped by them are as large as the records."""
    kept, write = [], monitoring.materialize
    monkeypatch.setattr(monitoring, "materialize", lambda df, purpose: kept.append(df) or write(df, purpose))
    monitoring.lab_turnaround(spark, sf001)
    assert kept and all("Exchange" not in df._jdf.queryExecution().executedPlan().toString() for df in kept)
