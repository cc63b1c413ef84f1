"""Checks of what the laboratories and the form deliver, and of how the epidemic moves.

All of them count first and compare afterwards: windows and joins run on
tables of days, laboratories or distinct deliveries, not on raw rows.
"""

from __future__ import annotations

import datetime as dt

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortrisk.operators import clean, nowcast, waves
from cohortrisk.operators.quantiles import exact_quantiles
from cohortrisk.operators.scoring import encode_requests
from cohortrisk.sources.tables import read_records, read_requests, read_typed_records
from cohortrisk.spec import FEATURES, LABEL, NEGATIVE, OUTCOME, POSITIVE
from cohortrisk.workspace import materialize, run_folder

#: Delay buckets in days, by their last day; earlier ones come first.
DELAYS = (("clock_error", -1), ("0-2", 2), ("3-9", 9), ("10-29", 29), ("30-89", 89))
LATEST, UNDATED = "90+", "no_test_date"


def _definite() -> Column:
    return F.coalesce(F.col(OUTCOME).isin(POSITIVE, NEGATIVE), F.lit(False))


def lab_outcome_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per laboratory: rows, definite and indefinite outcomes, and shares, to spot labs that send unusable outcomes."""
    labs = read_records(spark, folder).groupBy("lab_code").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(_definite()).alias("definite"), F.count_if(~_definite()).alias("indefinite")
    )
    return labs.withColumns(
        {
            "indefinite_share": F.col("indefinite") / F.col("rows"),
            "row_share": F.col("rows") / F.sum("rows").over(Window.partitionBy()),
        }
    )


def retest_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """How the outcome changes between successive deliveries of one record.

    Deliveries go by time received, then by outcome. Exact repeats are counted
    before the deliveries are put in order, so a record that was sent very
    often costs no more than its different deliveries.
    """
    outcome = F.when(_definite(), F.col(OUTCOME)).otherwise("indefinite")
    sent = read_records(spark, folder).groupBy("record_id", "received_at", outcome.alias("outcome")).agg(F.count(F.lit(1)).alias("n"))
    order = Window.partitionBy("record_id").orderBy("received_at", "outcome")
    after, when = F.lead("outcome").over(order), F.lead("received_at").over(order)
    steps = sent.select("record_id", "received_at", "outcome", "n", after.alias("next"), when.alias("next_at"))
    pair = "struct<outcome_before: string, outcome_after: string, later: boolean, pairs: bigint>"
    repeats = F.struct("outcome", "outcome", F.lit(False), F.col("n") - 1).cast(pair)
    change = F.struct("outcome", "next", F.col("next_at") > F.col("received_at"), F.when(F.col("next").isNotNull(), 1).otherwise(0)).cast(pair)
    pairs = steps.select("record_id", F.explode(F.array(repeats, change)).alias("pair")).select("record_id", "pair.*").where("pairs > 0")
    keys = ["outcome_before", "outcome_after", "later"]
    by_record = pairs.groupBy("record_id", *keys).agg(F.sum("pairs").alias("pairs"))
    counted = by_record.groupBy(*keys).agg(F.sum("pairs").alias("pairs"), F.count(F.lit(1)).alias("records"))
    return counted.withColumn("share", F.col("pairs") / F.sum("pairs").over(Window.partitionBy("later")))


def late_record_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per delay between test day and the UTC day of receipt, clock errors included. Always one row per bucket."""
    delay = F.floor(F.unix_seconds("received_at") / 86_400) - F.unix_date("Test_date")
    bucket = F.when(delay.isNull(), UNDATED)
    for name, last in DELAYS:
        bucket = bucket.when(delay <= last, name)
    by_file = read_records(spark, folder).groupBy(bucket.otherwise(LATEST).alias("bucket"), "source_file").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(_definite()).alias("definite_rows")
    )
    found = by_file.groupBy("bucket").agg(F.sum("rows").alias("rows"), F.sum("definite_rows").alias("definite_rows"), F.count("source_file").alias("source_files"))
    names = [name for name, _ in DELAYS] + [LATEST, UNDATED]
    every = spark.createDataFrame([(n,) for n in names], "bucket string").join(found, "bucket", "left").fillna(0)
    return every.withColumn("share", F.try_divide("rows", F.sum("rows").over(Window.partitionBy())))


def request_retry_profile(spark: SparkSession, folder: str) -> DataFrame:
    """How often requests are sent and how many seconds lie between first and last, to size the retry window of scoring."""
    micros = F.unix_micros("submitted_at")
    sent = read_requests(spark, folder).groupBy("request_id").agg(F.count(F.lit(1)).alias("requests"), (F.max(micros) - F.min(micros)).alias("spread"))
    spreads = materialize(sent.groupBy("requests", "spread").agg(F.count(F.lit(1)).alias("ids")), "retry-spreads")
    quantiles = exact_quantiles(spreads, "requests", "spread", "ids", (50, 99))
    sizes = spreads.groupBy("requests").agg(F.sum("ids").alias("request_ids"), (F.max("spread") / 1e6).alias("max_spread"))
    seconds = [(F.col(p) / 1e6).alias(name) for p, name in (("p50", "median_spread"), ("p99", "p99_spread"))]
    return sizes.join(quantiles, "requests").select("requests", "request_ids", *seconds, "max_spread")


def lab_turnaround(spark: SparkSession, folder: str) -> DataFrame:
    """Hours from the start of the sample day (UTC) to the result, for each laboratory and over all, to spot slow ones.

    Results from before their sample day are clock errors: counted, but left
    out of the quantiles. Quantiles are values that occur.
    """
    micros = F.unix_micros("received_at") - F.unix_date("Test_date").cast("long") * 86_400_000_000
    # Hardly two delays are equal, so rows are counted by range of delays, never by delay.
    delays = materialize(read_records(spark, folder).where("Test_date IS NOT NULL").select("lab_code", micros.alias("delay")), "lab-delays")
    both = F.explode(F.array(F.struct("lab_code", F.lit(False).alias("all_labs")), F.struct(F.lit(None).cast("string").alias("lab_code"), F.lit(True).alias("all_labs"))))
    stored = delays.select(both.alias("of"), "delay", F.lit(1).cast("long").alias("n"))
    quantiles = exact_quantiles(stored.where("delay >= 0"), "of", "delay", "n", (50, 90, 99))
    early = F.coalesce(F.sum(F.when(F.col("delay") < 0, F.col("n"))), F.lit(0).cast("long"))
    labs = stored.groupBy(F.col("of").alias("lab")).agg(F.sum("n").alias("rows"), early.alias("clock_errors"))
    hours = [(F.col(p) / 3.6e9).alias(name) for p, name in (("p50", "median_hours"), ("p90", "p90_hours"), ("p99", "p99_hours"))]
    return labs.join(quantiles, F.col("lab") == F.col("of"), "left").select("lab.lab_code", "lab.all_labs", "rows", "clock_errors", *hours)


def epidemic_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Tests, positives and positivity per test day, and over the seven days that end with it (NULL for rows without a day)."""
    tests = clean.with_label(clean.definite(read_records(spark, folder)))
    days = tests.groupBy("Test_date").agg(F.count(F.lit(1)).alias("tests"), F.sum(LABEL).cast("long").alias("positives"))
    week = Window.orderBy(F.unix_date("Test_date")).rangeBetween(-6, 0)  # over one row per day
    dated = F.col("Test_date").isNotNull()
    return (
        days.withColumn("positivity", F.col("positives") / F.col("tests"))
        .withColumns({f"{c}_7d": F.when(dated, F.sum(c).over(week)) for c in ("tests", "positives")})
        .withColumn("positivity_7d", F.col("positives_7d") / F.col("tests_7d"))
    )


def wave_boundaries(spark: SparkSession, folder: str, penalty: float = 0.05) -> DataFrame:
    """Stretches of test days between which the level of daily positives changed, one row each.

    ``penalty`` is what a further stretch must explain, as a share of all variation.
    """
    tests = clean.with_label(clean.definite(read_records(spark, folder))).where("Test_date IS NOT NULL")
    days = tests.groupBy("Test_date").agg(F.count(F.lit(1)).alias("tests"), F.sum(LABEL).cast("long").alias("positives")).orderBy("Test_date").collect()
    rows = []
    for begin, end in waves.level_changes([d.positives for d in days], penalty):
        part = days[begin:end]
        positives = sum(d.positives for d in part)
        rows.append((part[0].Test_date, part[-1].Test_date, len(part), sum(d.tests for d in part), positives, positives / len(part)))
    return spark.createDataFrame(rows, "first_day date, last_day date, test_days long, tests long, positives long, mean_positives double")


def recent_days_nowcast_job(spark: SparkSession, folder: str, as_of: dt.date | None = None) -> DataFrame:
    """Results known per test day on the evening of ``as_of``, how many are expected in the end, and how many there were.

    By default ``as_of`` is the last test day. Days and delays bound the counts that are gathered.
    """
    tests = clean.with_label(clean.definite(read_records(spark, folder))).where("Test_date IS NOT NULL")
    received = F.floor(F.unix_seconds("received_at") / 86_400)
    delay = F.greatest(received - F.unix_date("Test_date"), F.lit(0)).cast("int")
    found = tests.groupBy("Test_date", delay.alias("delay")).agg(F.count(F.lit(1)).alias("tests"), F.sum(LABEL).cast("long").alias("positives")).collect()
    columns = "Test_date date, tests_known long, tests_expected double, tests_final long, positives_known long, positives_expected double, positives_final long"
    if not found:
        return spark.createDataFrame([], columns)
    days = sorted({r.Test_date for r in found})
    first, last = days[0], as_of or days[-1]
    shape = (days[-1] - first).days + 1, max(r.delay for r in found) + 1
    results = []
    for measure in ("tests", "positives"):
        counts = np.zeros(shape, np.int64)
        for r in found:
            counts[(r.Test_date - first).days, r.delay] = r[measure]
        results.append((*nowcast.expected_totals(counts, (last - first).days), counts.sum(1)))
    rows = []
    for day in days:
        at = (day - first).days
        if results[0][0][at]:
            rows.append((day, *(kind(x[at]) for own in results for kind, x in zip((int, float, int), own))))
    return spark.createDataFrame(rows, columns)


def form_drift(spark: SparkSession, folder: str) -> DataFrame:
    """How far each week's form requests differ from the tested people, by feature and by all features together.

    The distance is the share of requests that would have to change for both to be alike.
    """
    day = F.date_from_unix_date(F.floor(F.unix_seconds("submitted_at") / 86_400).cast("int"))
    asked = encode_requests(read_requests(spark, folder)).groupBy(F.trunc(day, "week").alias("week"), *FEATURES).agg(F.count(F.lit(1)).alias("n"))
    tested = clean.encode_records(read_records(spark, folder)).groupBy(*FEATURES).agg(F.count(F.lit(1)).alias("n"))
    values = [F.struct(F.lit(f).alias("feature"), F.col(f).cast("string").alias("value")) for f in FEATURES]
    values.append(F.struct(F.lit("all").alias("feature"), F.concat_ws(",", *FEATURES).alias("value")))

    def shares(counts: DataFrame, *by: str) -> DataFrame:
        levels = counts.select(*by, F.explode(F.array(*values)).alias("of"), "n").groupBy(*by, "of.feature", "of.value").agg(F.sum("n").alias("n"))
        return levels.withColumn("total", F.sum("n").over(Window.partitionBy(*by, "feature")))

    usual = shares(tested).select("feature", "value", (F.col("n") / F.col("total")).alias("usual"))
    both = shares(asked, "week").join(usual, ["feature", "value"], "left")
    common = F.sum(F.least(F.col("n") / F.col("total"), F.coalesce("usual", F.lit(0.0))))
    weeks = both.groupBy("week", "feature").agg(F.sum("n").alias("requests"), common.alias("common"))
    distance = F.lit(None).cast("double") if tested.isEmpty() else F.greatest(F.lit(0.0), 1 - F.col("common"))
    return weeks.select("week", "feature", "requests", distance.alias("distance"))


def pattern_risk_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Positivity of each feature pattern by test week, beside its positivity over all weeks."""
    encoded = clean.encode_records(read_records(spark, folder), keep=("Test_date",))
    weeks = encoded.groupBy(F.trunc("Test_date", "week").alias("week"), *FEATURES).agg(
        F.count(F.lit(1)).alias("rows"), F.sum(LABEL).cast("long").alias("positives")
    )
    pattern = Window.partitionBy(*FEATURES)
    return weeks.withColumns(
        {
            "positivity": F.col("positives") / F.col("rows"),
            "overall_positivity": F.sum("positives").over(pattern) / F.sum("rows").over(pattern),
        }
    )


def current_cases_job(spark: SparkSession, folder: str) -> DataFrame:
    """One encoded row per case of both extracts: its latest definite result.

    Of lines received at the same time the largest by label, then by codes,
    counts. ``lines`` has all deliveries of the case; ``revised`` says that its
    definite results disagree. Lines of cases without a definite result are
    written beside the cases, under ``undecided_lines``.
    """
    label = F.when(F.col(OUTCOME) == POSITIVE, 1).when(F.col(OUTCOME) == NEGATIVE, 0)
    text, typed = (
        clean.encode_features(read(spark, folder)).select("record_id", "received_at", OUTCOME, label.alias(LABEL), *FEATURES)
        for read in (read_records, read_typed_records)
    )
    lines = text.unionByName(typed)
    result = F.when(F.col(LABEL).isNotNull(), F.struct("received_at", LABEL, *FEATURES))
    cases = lines.groupBy("record_id").agg(
        F.max(result).alias("current"), F.count(F.lit(1)).alias("lines"), (F.min(LABEL) < F.max(LABEL)).alias("revised")
    )
    cases, out = materialize(cases, "cases"), run_folder(spark, "current-cases-job")
    undecided = lines.join(cases.where("current IS NULL"), "record_id", "left_semi")
    undecided.write.parquet(f"{out}/undecided_lines")
    columns = ["current.received_at", *(f"current.{f}" for f in FEATURES), f"current.{LABEL}", "lines", "revised"]
    cases.where("current IS NOT NULL").select("record_id", *columns).write.parquet(f"{out}/current_cases")
    return spark.read.parquet(f"{out}/current_cases")
