"""Parquet tables of the workload, read with declared schemas.

A table ``NAME`` lives at ``<folder>/NAME.parquet`` (one file or a folder of
part files). Reading with a declared schema skips inference and makes a
missing or retyped column fail at analysis time instead of mid-job.
"""

from __future__ import annotations

import os
from typing import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_S = T.StringType()

TEST_RECORDS_SCHEMA = T.StructType(
    [
        T.StructField("record_id", T.LongType()),
        T.StructField("Test_date", T.DateType()),
        T.StructField("Cough_symptoms", _S),
        T.StructField("Fever", _S),
        T.StructField("Sore_throat", _S),
        T.StructField("Shortness_of_breath", _S),
        T.StructField("Headache", _S),
        T.StructField("Corona", _S),
        T.StructField("Age_60_above", _S),
        T.StructField("Sex", _S),
        T.StructField("Known_contact", _S),
        T.StructField("lab_code", _S),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("source_file", _S),
        T.StructField("lab_note", _S),
    ]
)

TYPED_TEST_RECORDS_SCHEMA = T.StructType(
    [
        T.StructField("record_id", T.LongType()),
        T.StructField("Test_date", T.DateType()),
        T.StructField("Cough_symptoms", T.BooleanType()),
        T.StructField("Fever", T.BooleanType()),
        T.StructField("Sore_throat", T.BooleanType()),
        T.StructField("Shortness_of_breath", T.BooleanType()),
        T.StructField("Headache", T.BooleanType()),
        T.StructField("Corona", _S),
        T.StructField("Age_60_above", _S),
        T.StructField("Sex", _S),
        T.StructField("Known_contact", _S),
        T.StructField("lab_code", _S),
        T.StructField("received_at", T.TimestampType()),
    ]
)

SYMPTOM_REQUESTS_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("submitted_at", T.TimestampType()),
        T.StructField("cough", T.BooleanType()),
        T.StructField("fever", T.BooleanType()),
        T.StructField("sore_throat", T.BooleanType()),
        T.StructField("shortness_of_breath", T.BooleanType()),
        T.StructField("headache", T.BooleanType()),
        T.StructField("age_60", T.BooleanType()),
        T.StructField("sex", _S),
        T.StructField("contact", _S),
    ]
)

SCHEMAS = {
    "test_records": TEST_RECORDS_SCHEMA,
    "typed_test_records": TYPED_TEST_RECORDS_SCHEMA,
    "symptom_requests": SYMPTOM_REQUESTS_SCHEMA,
}

# Columns that carry a physical row identity: the part file a row came from and
# its position in that file. Together they are unique and do not depend on how
# a later stage partitions the rows, so hashing them gives repeatable draws.
ROW_FILE = "_row_file"
ROW_INDEX = "_row_index"
ROW_KEY = (ROW_FILE, ROW_INDEX)


def table_path(folder: str, name: str) -> str:
    """Where table ``name`` lives inside ``folder``."""
    return os.path.join(folder, f"{name}.parquet")


def read_table(
    spark: SparkSession,
    folder: str,
    name: str,
    *,
    schema: T.StructType | None = None,
    row_key: bool = False,
) -> DataFrame:
    """Read table ``name`` from ``folder`` with its declared schema.

    With ``row_key`` the two ``ROW_KEY`` columns are attached from the file
    metadata: the file's path below the table's root (partition folders may
    repeat file names) and the row's place in it. This costs next to nothing
    and gives splits a stable key even for rows that repeat exactly.
    """
    schema = schema if schema is not None else SCHEMAS.get(name)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    df = reader.parquet(table_path(folder, name))
    if row_key:
        df = df.select(
            "*",
            F.regexp_replace(F.col("_metadata.file_path"), rf"^.*/{name}\.parquet/?", "").alias(ROW_FILE),
            F.col("_metadata.row_index").alias(ROW_INDEX),
        )
    return df


def read_records(spark: SparkSession, folder: str, *, row_key: bool = False) -> DataFrame:
    """The text-flag test-record extract."""
    return read_table(spark, folder, "test_records", row_key=row_key)


def read_typed_records(spark: SparkSession, folder: str, *, row_key: bool = False) -> DataFrame:
    """The extract whose symptom flags arrive typed as booleans."""
    return read_table(spark, folder, "typed_test_records", row_key=row_key)


def read_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Submissions of the symptom-check form."""
    return read_table(spark, folder, "symptom_requests")


def requests_table(spark: SparkSession, answers: Iterable[Mapping[str, object]]) -> DataFrame:
    """Form submissions held in memory (one dict per submission) as a request table.

    Keys are the request columns; a missing key is NULL. The declared schema
    keeps column order and types fixed (inferring from dicts would sort the
    columns by name and widen the types).
    """
    names = SYMPTOM_REQUESTS_SCHEMA.names
    rows = [tuple(a.get(n) for n in names) for a in answers]
    return spark.createDataFrame(rows, SYMPTOM_REQUESTS_SCHEMA)
