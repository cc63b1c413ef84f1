"""Request encoding, banding ties, message text and batch/stream equality."""

from __future__ import annotations

import os

from pyspark.sql import Window
from pyspark.sql import functions as F

from cohortrisk.operators import scoring
from cohortrisk.plans import evaluation, models, streams
from cohortrisk.sources.tables import SYMPTOM_REQUESTS_SCHEMA, TEST_RECORDS_SCHEMA, read_records, read_requests
from cohortrisk.spec import FOREST_ANSWER, NETWORK_ANSWER, SHORT_ANSWER
from cohortrisk.streaming import jobs
from tests.conftest import spark_rows


def _requests(spark, rows):
    return spark.createDataFrame(rows, SYMPTOM_REQUESTS_SCHEMA)


def test_request_rules_are_case_sensitive(spark):
    import datetime as dt

    t = dt.datetime(2020, 6, 1)
    # Made-up form requests for the test, with the spellings API clients send.
    rows = [
        (1, t, True, False, None, True, False, None, "Male", "Contact with confirmed"),
        (2, t, None, None, None, None, None, True, "Female", "Abroad"),
        (3, t, False, False, False, False, False, False, "Other", "Other"),
        (4, t, False, False, False, False, False, False, "male", "abroad"),
        (5, t, False, False, False, False, False, False, None, None),
        (6, t, False, False, False, False, False, False, " Male", "Abroad "),
    ]
    got = {r["request_id"]: r for r in scoring.encode_requests(_requests(spark, rows)).collect()}
    assert (got[1]["Cough_symptoms"], got[1]["Fever"], got[1]["Sore_throat"], got[1]["Age_60_above"]) == (1, 0, 0, 0)
    assert (got[1]["Sex"], got[1]["Known_contact"]) == (1, 2)
    assert (got[2]["Sex"], got[2]["Known_contact"], got[2]["Age_60_above"]) == (0, 1, 1)
    for k in (3, 4, 5, 6):
        assert (got[k]["Sex"], got[k]["Known_contact"]) == (0, 0)


def test_band_ties_and_confidence(spark):
    df = spark.createDataFrame([(0.5,), (0.123,), (0.876,)], "p_positive double")
    rows = {r["p_positive"]: r for r in scoring.risk_bands(df).collect()}
    assert (rows[0.5]["forest_band"], rows[0.5]["network_band"], rows[0.5]["confidence"]) == ("Low", "High", "50.0")
    assert (rows[0.123]["forest_band"], rows[0.123]["confidence"]) == ("Low", "12.3")
    assert rows[0.876]["forest_band"] == "High"


def test_messages(spark):
    df = spark.createDataFrame([(1, 0.876), (0, 0.123)], "prediction int, p_positive double")
    msgs = [r["message"] for r in scoring.phrase(df, FOREST_ANSWER).collect()]
    assert msgs[0] == "⚠️ High Likelihood of COVID-19 (87.6% AI Confidence). Please consult a healthcare professional."
    assert msgs[1] == "✅ Low Likelihood of COVID-19 (12.3% AI Confidence). Continue monitoring your health."
    assert [r["message"] for r in scoring.phrase(df, SHORT_ANSWER).collect()] == [
        "High Likelihood (87.6%)",
        "Low Likelihood (12.3%)",
    ]
    assert scoring.phrase(df, NETWORK_ANSWER).collect()[0]["message"].endswith("Please isolate and test.")


def test_request_scores_like_record_with_same_codes(spark, sf001):
    from cohortrisk.operators import forest

    model = models.trained_forest(spark, sf001, models.MAIN_FOREST)
    reqs = models.forest_request_scores(spark, sf001)
    coded = scoring.encode_requests(read_requests(spark, sf001))
    per_request = reqs.join(coded, ["request_id", "submitted_at"]).dropDuplicates(["request_id", "submitted_at"])
    again = forest.score_forest(model, per_request.drop("prediction", "p_positive", "message"))
    diff = per_request.alias("a").join(again.alias("b"), ["request_id", "submitted_at"]).where(
        F.abs(F.col("a.p_positive") - F.col("b.p_positive")) > 1e-12
    )
    assert diff.count() == 0


def _landing(spark, folder, table, schema, parts, tmp):
    """Copy a table into a landing folder of several files, oldest rows first."""
    df = spark.read.schema(schema).parquet(os.path.join(folder, f"{table}.parquet"))
    time_col = "submitted_at" if table == "symptom_requests" else "received_at"
    ranked = df.withColumn("_b", F.ntile(parts).over(Window.orderBy(time_col)))
    for b in range(1, parts + 1):
        ranked.where(F.col("_b") == b).drop("_b").coalesce(1).write.mode("overwrite").parquet(os.path.join(tmp, f"part-{b:03d}"))
    landing = os.path.join(tmp, "landing")
    os.makedirs(landing)
    for b in range(1, parts + 1):
        src = os.path.join(tmp, f"part-{b:03d}")
        (name,) = [n for n in os.listdir(src) if n.endswith(".parquet")]
        os.link(os.path.join(src, name), os.path.join(landing, f"{b:03d}-{name}"))
    return landing


def _stop_after_first_batch(query):
    import time

    while not any(p["numInputRows"] > 0 for p in query.recentProgress):
        time.sleep(0.2)
    query.stop()


def test_score_stream_survives_restart(spark, sf001, scratch):
    landing = _landing(spark, sf001, "symptom_requests", SYMPTOM_REQUESTS_SCHEMA, 4, scratch)
    out, ck = os.path.join(scratch, "scored"), os.path.join(scratch, "ck")

    def start(interval=None):
        src = jobs.file_stream(spark, landing, SYMPTOM_REQUESTS_SCHEMA, max_files_per_trigger=1)
        return jobs.start_request_scoring(
            src, evaluation.stand_in_scorer, SHORT_ANSWER, out, ck, with_band=True, interval=interval
        )

    _stop_after_first_batch(start("1 hour"))
    first = spark.read.parquet(out).count()
    assert 0 < first < read_requests(spark, sf001).count()
    start().awaitTermination()
    streamed = spark.read.parquet(out)
    batch = evaluation.score_requests(spark, sf001)
    assert spark_rows(streamed) == spark_rows(batch)


def test_record_stream_survives_restart(spark, sf001, scratch):
    landing = _landing(spark, sf001, "test_records", TEST_RECORDS_SCHEMA, 3, scratch)
    enc, quar, ck = (os.path.join(scratch, n) for n in ("enc", "quar", "ck"))

    def start(interval=None):
        src = jobs.file_stream(spark, landing, TEST_RECORDS_SCHEMA, max_files_per_trigger=1)
        return jobs.start_record_encoding(src, enc, quar, ck, interval=interval)

    _stop_after_first_batch(start("1 hour"))
    assert 0 < jobs.read_batches(spark, enc).count() < read_records(spark, sf001).count()
    start().awaitTermination()
    from cohortrisk.plans import records

    assert spark_rows(jobs.read_batches(spark, enc)) == spark_rows(records.encode_records(spark, sf001))
    raw = read_records(spark, sf001)
    assert jobs.read_batches(spark, quar).count() + records.encode_records(spark, sf001).count() == raw.count()


def test_stream_query_equals_batch(spark, sf001):
    assert spark_rows(streams.score_stream(spark, sf001)) == spark_rows(evaluation.score_requests(spark, sf001))


def test_forest_stream_equals_batch(spark, sf001):
    streamed = streams.forest_score_stream(spark, sf001)
    assert spark_rows(streamed) == spark_rows(models.forest_request_scores(spark, sf001))
