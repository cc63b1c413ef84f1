"""Edge cases of the cleaning and encoding rules, on small tables built here."""

from __future__ import annotations

from pyspark.sql import types as T

from cohortrisk.operators import clean, correlation, summary
from cohortrisk.spec import FEATURES, FLAGS

RAW = T.StructType(
    [T.StructField("record_id", T.LongType()), T.StructField("received_at", T.StringType())]
    + [T.StructField(c, T.StringType()) for c in FEATURES + ("Corona",)]
)

# Made-up rows: mixed case, all "no", missing values, upper case, near misses,
# and three outcomes that are not definite (indefinite, wrong case, NULL).
ROWS = [
    (1, "t", "TRUE", "True", "true", "FALSE", "False", "Yes", "male", "Contact with confirmed", "positive"),
    (2, "t", "FALSE", "FALSE", "FALSE", "FALSE", "FALSE", "No", "female", "Other", "negative"),
    (3, "t", "None", None, "None", None, "None", "None", "None", "None", "negative"),
    (4, "t", "false", "TRUE", "false", "TRUE", "TRUE", "YES", "MALE", "ABROAD", "positive"),
    (5, "t", "1", " true", "yes", "T", "0", "true", "m", "contact", "negative"),
    (6, "t", "TRUE", "TRUE", "TRUE", "TRUE", "TRUE", "Yes", "male", "Abroad", "other"),
    (7, "t", "TRUE", "TRUE", "TRUE", "TRUE", "TRUE", "Yes", "male", "Abroad", "Positive"),
    (8, "t", "TRUE", "TRUE", "TRUE", "TRUE", "TRUE", "Yes", "male", "Abroad", None),
]

EXPECTED = {
    1: ((1, 1, 1, 0, 0, 1, 1, 2), 1),
    2: ((0, 0, 0, 0, 0, 0, 0, 0), 0),
    3: ((0, 0, 0, 0, 0, 0, 0, 0), 0),
    4: ((0, 1, 0, 1, 1, 1, 1, 1), 1),
    5: ((0, 0, 0, 0, 0, 0, 0, 0), 0),
}


def _raw(spark, rows=ROWS):
    return spark.createDataFrame(rows, RAW)


def test_encode_records_edge_rows(spark):
    out = {r["record_id"]: r for r in clean.encode_records(_raw(spark)).collect()}
    assert set(out) == set(EXPECTED)
    for rid, (codes, label) in EXPECTED.items():
        assert tuple(out[rid][f] for f in FEATURES) == codes
        assert out[rid]["label"] == label


def test_quarantine_is_the_complement(spark):
    raw = _raw(spark)
    kept = clean.definite(raw).count()
    dropped = {r["record_id"] for r in clean.indefinite(raw).collect()}
    assert dropped == {6, 7, 8}
    assert kept + len(dropped) == raw.count()


def test_encoding_twice_zeroes_every_feature(spark):
    once = clean.encode_records(_raw(spark))
    twice = clean.encode_features(once.drop("label").withColumn("Corona", once["Corona"]))
    assert all(all(r[f] == 0 for f in FEATURES) for r in twice.collect())


def test_typed_flags_read_like_text(spark):
    schema = T.StructType(
        [T.StructField("record_id", T.LongType()), T.StructField("received_at", T.StringType())]
        + [T.StructField(c, T.BooleanType()) for c in FLAGS]
        + [T.StructField(c, T.StringType()) for c in ("Age_60_above", "Sex", "Known_contact", "Corona")]
    )
    typed = spark.createDataFrame(
        [(1, "t", True, False, None, True, False, "Yes", "male", "Abroad", "positive")], schema
    )
    text = _raw(spark, [(1, "t", "true", "false", None, "true", "false", "Yes", "male", "Abroad", "positive")])
    a = clean.encode_records(typed).collect()[0].asDict()
    b = clean.encode_records(text).collect()[0].asDict()
    assert a == b


def test_empty_table(spark):
    empty = clean.encode_records(spark.createDataFrame([], RAW))
    assert summary.row_count(empty).collect()[0]["rows"] == 0
    assert summary.outcome_counts(empty).count() == 0
    assert summary.clinical_summary(empty).where("section = 'total'").collect()[0]["n"] == 0


def test_no_positives_gives_null_means(spark):
    negatives = clean.encode_records(_raw(spark, [r for r in ROWS if r[-1] == "negative"]))
    row = summary.flag_prevalence(negatives).collect()[0]
    assert all(v is None for v in row)
    assert summary.top_flags(negatives).count() == 0


def test_constant_feature_has_null_correlation(spark):
    enc = clean.encode_records(_raw(spark))
    corr = {r["feature"]: r["corr"] for r in correlation.label_corr_ranking(enc).collect()}
    assert corr["Sore_throat"] is not None
    assert corr["label"] == 1.0
    constant = enc.withColumn("Headache", enc["label"] * 0)
    corr = {r["feature"]: r for r in correlation.label_corr_ranking(constant).collect()}
    assert corr["Headache"]["corr"] is None
    assert corr["Headache"]["rank"] == 9


def test_unrecognised_tokens_keep_raw_text(spark):
    prof = {(r["column"], r["value"]): r["rows"] for r in clean.unrecognised_tokens(_raw(spark)).collect()}
    assert prof[("Fever", " true")] == 1
    assert prof[("Fever", None)] == 1
    assert prof[("Corona", "Positive")] == 1
    assert prof[("Corona", None)] == 1
    assert ("Fever", "TRUE") not in prof


def test_encoders_stay_in_codegen_without_exchange(spark, sf001):
    from cohortrisk.plans import records

    plan = records.encode_records(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan
    assert "Python" not in plan
    assert "PushedFilters: [In(Corona" in plan or "In(Corona" in plan


def test_correlation_skips_missing_values_and_takes_large_integers(spark):
    rows = [(1, 4), (2, None), (3, 1), (None, 9), (4, 2)]  # pairs with both values: (1, 4), (3, 1), (4, 2)
    for scale in (1, 2**59):
        df = spark.createDataFrame([tuple(v and v * scale for v in r) for r in rows], "x long, y long")
        got = {(r["feature_a"], r["feature_b"]): r["corr"] for r in correlation.corr_matrix(df, ["x", "y"]).collect()}
        assert got["x", "x"] == 1.0 and abs(got["x", "y"] + 11 / 14) < 1e-12 and got["x", "y"] == got["y", "x"]
