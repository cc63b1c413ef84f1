"""The hourly request counts are the same for any order of arrival, and across stops."""

from __future__ import annotations

import datetime as dt
import os
import random

import pandas as pd

from cohortrisk.plans import streams
from cohortrisk.plans.streams_sql import HOURLY_RISK
from cohortrisk.sources.tables import SYMPTOM_REQUESTS_SCHEMA
from cohortrisk.streaming import hourly
from tests.conftest import duck_rows, spark_rows

NOON = dt.datetime(2020, 6, 1, 12, tzinfo=dt.timezone.utc)


def land(spark, folder, requests):
    rows = [{"request_id": i, "submitted_at": NOON + dt.timedelta(minutes=m), "fever": high, "cough": high, "headache": high, "contact": "Contact with confirmed" if high else None} for i, m, high in requests]
    spark.createDataFrame([tuple(r.get(c) for c in SYMPTOM_REQUESTS_SCHEMA.names) for r in rows], SYMPTOM_REQUESTS_SCHEMA).coalesce(1).write.mode("append").parquet(f"{folder}/symptom_requests.parquet")


def test_any_order_of_arrival_and_stops(spark, scratch):
    """Made-up requests: retries, late rows that move a request to an earlier hour, and answers that turn high."""
    requests = [(1, 5, False), (1, 5, False), (1, -3, True), (2, 61, True), (2, 62, False), (3, 59, False), (3, 130, True), (4, 200, False), (4, 10, False), (4, 9, False)]
    want = {(NOON - dt.timedelta(hours=1), 1, 1), (NOON, 2, 1), (NOON + dt.timedelta(hours=1), 1, 1)}
    for order in range(2):
        folder, out = f"{scratch}/landing{order}", f"{scratch}/hours{order}"
        random.Random(order).shuffle(requests)
        for part in (requests[:4], requests[4:5], requests[5:]):
            land(spark, folder, part)
            found = streams.hourly_risk_stream(spark, f"file://{folder}", out, max_files_per_trigger=1)
        assert {(r.hour.astimezone(dt.timezone.utc), r.requests, r.high_requests) for r in found.collect()} == want
        again = streams.hourly_risk_stream(spark, f"file://{folder}", out)
        assert spark_rows(again) == spark_rows(found)
        assert len(os.listdir(f"{out}/checkpoint/commits")) >= 3


def test_equals_sql(spark, sf001):
    columns, expected = duck_rows(sf001, HOURLY_RISK)
    found = streams.hourly_risk_stream(spark, sf001)
    assert found.columns == columns and spark_rows(found) == expected


class Kept:
    """State of one group, as Spark keeps it between batches."""

    exists = False

    def update(self, value):
        self.exists, self.get = True, value


def test_one_call_follows_many_requests():
    """Made-up requests of three hours in two batches; the second moves one to an earlier hour and makes another high."""
    hour, state = hourly.HOUR_MICROS, Kept()
    batch = lambda *rows: pd.DataFrame(rows, columns=["request", "sent", "high"])
    call = lambda *batches: [tuple(map(int, r)) for found in hourly._changes((0,), iter(batches), state) for r in found.itertuples(index=False)]
    many = [(i, hour * (1 + i % 2) + i, 0) for i in range(1000)]
    assert call(batch(*many[:600]), batch(*many[500:])) == [(1, 500, 0), (2, 500, 0)]
    assert call(batch((7, 5, 0), (8, 9 * hour, 1))) == [(0, 1, 0), (1, 0, 1), (2, -1, 0)]
    assert call(batch(*many)) == []
