"""Plan checks: encoders and scorers stay projections; filters reach the scan."""

from __future__ import annotations

import datetime as dt

from cohortrisk.operators import scoring
from cohortrisk.plans import evaluation, models, records
from cohortrisk.sources import requests_table
from cohortrisk.spec import SHORT_ANSWER


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_encoder_is_one_stage_next_to_the_scan(spark, sf001):
    plan = _plan(records.encode_records(spark, sf001))
    assert "Exchange" not in plan and "Python" not in plan
    assert "PushedFilters: [In(Corona" in plan
    assert "lab_note" not in plan.split("ReadSchema")[1]


def test_request_scoring_has_no_shuffle_or_python(spark, sf001):
    import re

    for df in (evaluation.score_requests(spark, sf001), models.forest_request_scores(spark, sf001)):
        plan = _plan(df)
        assert not re.search(r"(?<!Broadcast)Exchange ", plan)
        assert "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan
    assert "BroadcastHashJoin" in _plan(models.forest_request_scores(spark, sf001))


def test_summary_reads_the_table_once(spark, sf001):
    df = records.clinical_summary(spark, sf001)
    df.collect()
    final = _plan(df).split("Initial Plan")[0]
    assert final.count("FileScan parquet") == 1


def test_one_in_memory_request_scores_like_the_table(spark):
    # Made-up form answers for the test.
    answers = [
        {"request_id": 1, "submitted_at": dt.datetime(2020, 6, 1), "cough": True, "fever": True, "sex": "Male", "contact": "Abroad"},
        {"request_id": 2, "submitted_at": dt.datetime(2020, 6, 1), "headache": True, "contact": "Contact with confirmed"},
    ]
    df = requests_table(spark, answers)
    coded = {r["request_id"]: r for r in scoring.encode_requests(df).collect()}
    assert (coded[1]["Cough_symptoms"], coded[1]["Fever"], coded[1]["Sex"], coded[1]["Known_contact"]) == (1, 1, 1, 1)
    assert (coded[2]["Headache"], coded[2]["Sore_throat"], coded[2]["Known_contact"]) == (1, 0, 2)
    scored = {r["request_id"]: r for r in scoring.score_requests(df, evaluation.stand_in_scorer, SHORT_ANSWER).collect()}
    assert (scored[1]["p_positive"], scored[1]["message"]) == (0.44, "Low Likelihood (44.0%)")
    assert (scored[2]["p_positive"], scored[2]["message"]) == (0.56, "High Likelihood (56.0%)")
