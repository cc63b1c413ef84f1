"""CSV round trips keep every value; the holdout folders reload with their counts."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F
from cohortrisk.sources.csv_files import read_csv, read_csv_inferred, with_file_positions, write_csv
from cohortrisk.sources.tables import TEST_RECORDS_SCHEMA
from tests.conftest import spark_rows

# Made-up record rows whose text is hard to carry through CSV: padding, a
# doubled inner space, a no-break space, accents, full-width letters,
# commas, quotes, a line break and a long note.
ODD_ROWS = [
    (1, dt.date(2020, 3, 11), " TRUE", "FALSE ", "ＴＲＵＥ", "None", None, "positive", " Yes", "fémale",
     "Contact  with confirmed", "LB1", dt.datetime(2020, 3, 11, 1, 2, 3, 456789), "f.csv", 'said "hi", then left'),
    (2, None, "true", "false", "True", "False", "TRUE", " positive", "60+", "male ",
     "Abroad ", "LB2", dt.datetime(2020, 3, 12, 0, 0, 0, 1), "f.csv", "line one\nline two"),
    (3, dt.date(2020, 3, 13), None, None, None, None, None, None, None, None,
     "Other" + "x" * 1600, None, dt.datetime(2020, 3, 13), "g.csv", "n" * 4200),
]


def test_records_round_trip_exactly(spark, scratch):
    df = spark.createDataFrame(ODD_ROWS, TEST_RECORDS_SCHEMA)
    path = os.path.join(scratch, "records")
    write_csv(df, path)
    back = read_csv(spark, path, TEST_RECORDS_SCHEMA)
    assert back.schema == TEST_RECORDS_SCHEMA
    assert spark_rows(back) == spark_rows(df)


def test_inferred_scan_reads_every_line(spark, scratch):
    df = spark.createDataFrame(ODD_ROWS, TEST_RECORDS_SCHEMA)
    path = os.path.join(scratch, "records")
    write_csv(df, path)
    back = read_csv_inferred(spark, path)
    assert back.count() == len(ODD_ROWS)
    assert back.columns == list(TEST_RECORDS_SCHEMA.names)


def test_file_positions_are_a_key(spark, scratch):
    df = spark.range(0, 2500).select(F.col("id").cast("int").alias("v"))
    path = os.path.join(scratch, "nums")
    write_csv(df.repartition(3), path, max_records_per_file=400)
    keyed = with_file_positions(read_csv(spark, path, df.schema, multi_line=True))
    assert keyed.count() == 2500
    assert keyed.select("_row_file", "_row_index").distinct().count() == 2500
    per_file = keyed.groupBy("_row_file").agg(F.min("_row_index").alias("lo"), F.max("_row_index").alias("hi"), F.count("*").alias("n"))
    assert per_file.where("lo != 0 OR hi != n - 1").count() == 0
