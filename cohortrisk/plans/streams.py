"""Streaming queries: the request and record tables read as arriving files.

Each query runs its stream until every available file is processed and returns
the output table read back in batch. ``output`` names the folder that keeps the
results, the stream's progress and its model: called again with the same
folder, a query goes on where it stopped and reads new files only. Without it,
the query starts afresh in a new folder under the session's shared checkpoint
folder.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from cohortrisk.operators.scoring import encode_requests
from cohortrisk.plans import models
from cohortrisk.plans.evaluation import stand_in_scorer
from cohortrisk.sources.tables import SYMPTOM_REQUESTS_SCHEMA, TEST_RECORDS_SCHEMA, table_path
from cohortrisk.spec import FOREST_ANSWER, SHORT_ANSWER
from cohortrisk.streaming import hourly, jobs
from cohortrisk.workspace import exists, run_folder


def score_stream(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Requests scored with the stand-in scorer as they land; equals batch scoring."""
    out = output or run_folder(spark, "score-stream")
    source = jobs.file_stream(spark, table_path(folder, "symptom_requests"), SYMPTOM_REQUESTS_SCHEMA)
    query = jobs.start_request_scoring(
        source, stand_in_scorer, SHORT_ANSWER, os.path.join(out, "scored"), os.path.join(out, "checkpoint"), with_band=True
    )
    query.awaitTermination()
    return spark.read.parquet(os.path.join(out, "scored"))


def forest_score_stream(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Requests scored by the main forest, fitted and saved once before the stream first starts."""
    out = output or run_folder(spark, "forest-score-stream")
    saved = os.path.join(out, "model")
    if exists(spark, saved):
        model = models.load_model(spark, saved)
    else:
        model = models.trained_forest(spark, folder, models.MAIN_FOREST)
        models.save_model(model, saved)
    source = jobs.file_stream(spark, table_path(folder, "symptom_requests"), SYMPTOM_REQUESTS_SCHEMA)
    query = jobs.start_request_scoring(
        source, models.forest_scorer(model), FOREST_ANSWER, os.path.join(out, "scored"), os.path.join(out, "checkpoint")
    )
    query.awaitTermination()
    return spark.read.parquet(os.path.join(out, "scored"))


def stream_encode_records(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Record extract lines encoded as they land; clean rows appended, the rest quarantined."""
    out = output or run_folder(spark, "record-stream")
    source = jobs.file_stream(spark, table_path(folder, "test_records"), TEST_RECORDS_SCHEMA)
    encoded, quarantine = os.path.join(out, "encoded"), os.path.join(out, "quarantine")
    query = jobs.start_record_encoding(source, encoded, quarantine, os.path.join(out, "checkpoint"))
    query.awaitTermination()
    return jobs.read_batches(spark, encoded)


def hourly_risk_stream(spark: SparkSession, folder: str, output: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Distinct requests and high-risk answers per hour, kept up to date as requests arrive, late ones and retries included.

    Answers are judged by the stand-in scorer.
    """
    out = output or run_folder(spark, "hourly-risk-stream")
    source = jobs.file_stream(spark, table_path(folder, "symptom_requests"), SYMPTOM_REQUESTS_SCHEMA, max_files_per_trigger=max_files_per_trigger)
    changes = os.path.join(out, "changes")
    query = hourly.start_hourly_counts(stand_in_scorer(encode_requests(source)), changes, os.path.join(out, "checkpoint"))
    query.awaitTermination()
    return hourly.hourly_counts(spark.read.schema(hourly.CHANGES).parquet(changes))
