"""Split properties: complete, disjoint, exact quotas, repeatable, seed-dependent."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from cohortrisk.operators import split
from cohortrisk.plans import splits
from cohortrisk.sources.tables import ROW_KEY


def _counts(df):
    return {(r["split"], r["label"]): r["n"] for r in df.groupBy("split", "label").agg(F.count("*").alias("n")).collect()}


def _labels(spark, folder):
    enc = splits.keyed_records(spark, folder)
    return split.stratum_counts(enc, F.col("label"))


def test_holdout_quota_rules():
    assert split.holdout_quota({0: 13166, 1: 1467}, 0.2) == {0: 2634, 1: 293}
    assert split.holdout_quota({0: 10532, 1: 1174}, 0.25) == {0: 2633, 1: 294}
    assert split.holdout_quota({0: 5, 1: 5}, 0.25) == {0: 2, 1: 1}
    assert split.holdout_quota({0: 10, 1: 5}, 0.2) == {0: 2, 1: 1}
    assert split.holdout_quota({0: 0, 1: 0}, 0.2) == {0: 0, 1: 0}


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_stratified_sizes_are_exact(spark, request, which):
    folder = request.getfixturevalue(which)
    counts = _labels(spark, folder)
    quota = split.holdout_quota(counts, 0.2)
    got = _counts(splits.split_stratified(spark, folder))
    for k in counts:
        assert got[("test", k)] == quota[k]
        assert got[("train", k)] == counts[k] - quota[k]


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_three_way_sizes_are_exact(spark, request, which):
    folder = request.getfixturevalue(which)
    counts = _labels(spark, folder)
    q_test, q_val, train = split.three_way_sizes(counts)
    got = _counts(splits.split_three_way(spark, folder))
    for k in counts:
        assert (got[("test", k)], got[("validation", k)], got[("train", k)]) == (q_test[k], q_val[k], train[k])


def test_nested_sizes_are_exact(spark, sf001):
    counts = _labels(spark, sf001)
    q_test, n_val, n_train = split.nested_sizes(counts)
    df = splits.split_nested(spark, sf001)
    got = _counts(df)
    for k in counts:
        assert got[("test", k)] == q_test[k]
    totals = {r["split"]: r["n"] for r in df.groupBy("split").agg(F.count("*").alias("n")).collect()}
    assert totals["validation"] == n_val and totals["train"] == n_train


def test_every_row_once_and_repeatable(spark, odd):
    a = splits.split_three_way(spark, odd)
    n = splits.keyed_records(spark, odd).count()
    assert a.count() == n
    enc = splits.keyed_records(spark, odd)
    first = splits.three_way_parts(enc).select(*ROW_KEY, "split")
    again = splits.three_way_parts(enc.repartition(7)).select(*ROW_KEY, "split")
    assert first.select(*ROW_KEY).distinct().count() == n
    assert first.exceptAll(again).count() == 0
    other = splits.three_way_parts(enc, seed=7).select(*ROW_KEY, "split")
    assert first.exceptAll(other).count() > 0


def test_random_split_tolerance(spark, sf001):
    df = splits.split_random(spark, sf001)
    n = df.count()
    test = df.where("split = 'test'").count()
    assert abs(test - 0.2 * n) <= 2 * n**0.5
    for k, nk in _labels(spark, sf001).items():
        tk = df.where(f"split = 'test' AND label = {k}").count()
        assert abs(tk - 0.2 * nk) <= 2 * nk**0.5


@pytest.mark.parametrize("bits", [1, 53])
def test_sizes_are_exact_for_any_ranges(spark, odd, monkeypatch, bits):
    """Two ranges that hold nearly everything, and ranges of one draw each."""
    monkeypatch.setattr(split, "RANGE_BITS", bits)
    counts = _labels(spark, odd)
    quota = split.holdout_quota(counts, 0.2)
    got = _counts(splits.split_stratified(spark, odd))
    for k in counts:
        assert got[("test", k)] == quota[k]
    _, n_val, n_train = split.nested_sizes(counts)
    nested = splits.split_nested(spark, odd).groupBy("split").count().collect()
    assert {r["split"]: r["count"] for r in nested} == {"test": sum(quota.values()), "validation": n_val, "train": n_train}


def test_nested_split_matches_plain_windows(spark, odd):
    from pyspark.sql import Window

    enc = splits.keyed_records(spark, odd)
    quota, n_val, _ = split.nested_sizes(split.stratum_counts(enc, F.col("label")))
    ranked = lambda df, salt, *by: df.withColumn("_r", F.row_number().over(Window.partitionBy(*by).orderBy(split.draw(ROW_KEY, 42, salt), *ROW_KEY)))
    limit = F.when(F.col("label") == 1, quota[1]).otherwise(quota[0])
    rest = ranked(enc, "holdout", "label").where(F.col("_r") > limit).drop("_r")
    validation = ranked(rest, "validation", F.lit(0)).where(F.col("_r") <= n_val).select(*ROW_KEY)
    ours = splits.nested_parts(enc).where("split = 'validation'").select(*ROW_KEY)
    assert ours.exceptAll(validation).count() == 0 and ours.count() == validation.count()


@pytest.mark.parametrize("rows", [0, 1, 2, 4])
def test_tiny_tables_split(spark, rows):
    df = spark.range(rows).selectExpr("id", "CAST(id % 2 AS INT) AS label")
    for parts in (split.stratified_holdout, split.three_way_split, split.nested_split, split.plain_holdout):
        assert parts(df, ["id"]).where("split IS NOT NULL").count() == rows


def test_ranks_match_plain_window(spark, odd):
    """The banded ranking picks exactly the rows a whole-class window would pick."""
    from pyspark.sql import Window

    enc = splits.keyed_records(spark, odd)
    counts = split.stratum_counts(enc, F.col("label"))
    quota = split.holdout_quota(counts, 0.2)
    ours = split.stratified_holdout(enc, ROW_KEY, 0.2, seed=42).where("split = 'test'").select(*ROW_KEY)
    d = enc.withColumn("_d", split.draw(ROW_KEY, 42, "holdout"))
    rank = F.row_number().over(Window.partitionBy("label").orderBy("_d", *ROW_KEY))
    q = F.create_map(*[x for k, v in quota.items() for x in (F.lit(k), F.lit(v))])
    plain = d.withColumn("_r", rank).where(F.col("_r") <= q[F.col("label")]).select(*ROW_KEY)
    assert ours.exceptAll(plain).count() == 0 and plain.exceptAll(ours).count() == 0


def test_identical_copies_split_independently(spark, scratch):
    """A third of the rows are exact copies of one row; every copy still draws on its own."""
    import os

    from cohortrisk.operators import clean
    from cohortrisk.sources.tables import TEST_RECORDS_SCHEMA, read_records

    src = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001", "test_records.parquet")
    base = spark.read.schema(TEST_RECORDS_SCHEMA).parquet(src).where("Corona IN ('positive', 'negative')")
    n = base.count()
    m = n // 2
    # A made-up record repeated m times, identical in every column.
    first = base.first().asDict()
    first["lab_note"] = "repeated test row"
    copies = spark.range(m).select(
        *[F.lit(first[f.name]).cast(f.dataType).alias(f.name) for f in TEST_RECORDS_SCHEMA.fields]
    )
    folder = os.path.join(scratch, "tables")
    base.unionByName(copies).write.parquet(os.path.join(folder, "test_records.parquet"))
    records = read_records(spark, folder, row_key=True)
    enc = clean.encode_records(records, keep=("record_id", "received_at", "lab_note", *ROW_KEY))
    assert enc.count() == n + m
    counts = split.stratum_counts(enc, F.col("label"))
    quota = split.holdout_quota(counts, 0.2)
    parts = split.stratified_holdout(enc, ROW_KEY, 0.2, seed=42)
    got = _counts(parts)
    for k in counts:
        assert got[("test", k)] == quota[k]
    marked = F.col("lab_note") == "repeated test row"
    held = parts.where(marked & (F.col("split") == "test")).count()
    assert abs(held / m - 0.2) < 0.05
    rnd = split.random_split(enc, ROW_KEY, seed=42).where(marked)
    assert abs(rnd.where("split = 'test'").count() / m - 0.2) < 0.05


def test_split_is_one_scan_without_shuffle(spark, sf001):
    for parts in (splits.split_stratified, splits.split_three_way, splits.split_nested):
        plan = parts(spark, sf001)._jdf.queryExecution().executedPlan().toString()
        assert plan.count("FileScan parquet") == 1 and "Exchange" not in plan and "Window" not in plan


def test_rows_without_a_label_are_in_no_part(spark):
    df = spark.range(40).selectExpr("id", "CASE WHEN id < 30 THEN CAST(id % 2 AS INT) END AS label")
    parts = split.stratified_holdout(df, ["id"], 0.2)
    assert _counts(parts) == {("test", 0): 3, ("test", 1): 3, ("train", 0): 12, ("train", 1): 12, (None, None): 10}
