"""Structured Streaming jobs over landing folders of extract or request files.

Both jobs are stateless per row, so they need no watermark and no state
store: every micro-batch is the batch plan applied to the files that landed.
Progress lives in a checkpoint folder; a restarted query resumes after the
last committed batch.

* Request scoring writes through the Parquet file sink, whose commit log
  makes each micro-batch appear exactly once, even when a batch is retried.
* Record encoding splits every batch into clean encoded rows and a
  quarantine of rows without a definite outcome. ``foreachBatch`` writes
  each output under a folder named by the batch id, replacing it, so a
  replayed batch overwrites its own earlier attempt instead of adding
  copies.
"""

from __future__ import annotations

import os
from typing import Callable

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from cohortrisk.operators import clean, scoring
from cohortrisk.plans.records import QUARANTINE_COLUMNS
from cohortrisk.spec import FEATURES, OUTCOME, AnswerText
from cohortrisk.workspace import locate

BATCH_COLUMN = "batch_id"


def file_stream(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    *,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """A Parquet file stream over a landing folder, or over one table file.

    A single file is watched as its folder filtered to that file name. Files
    are taken oldest first.
    """
    reader = spark.readStream.schema(schema).option("latestFirst", "false")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    file, system = locate(spark, path)
    if system.exists(file) and system.getFileStatus(file).isFile():
        reader = reader.option("pathGlobFilter", os.path.basename(path))
        path = os.path.dirname(path)
    return reader.parquet(path)


def _trigger(writer, interval: str | None):
    """``availableNow`` (process what has landed, then stop) unless an interval is given."""
    if interval:
        return writer.trigger(processingTime=interval)
    return writer.trigger(availableNow=True)


def start_request_scoring(
    requests: DataFrame,
    scorer: Callable[[DataFrame], DataFrame],
    text: AnswerText,
    output_path: str,
    checkpoint_path: str,
    *,
    with_band: bool = False,
    interval: str | None = None,
) -> StreamingQuery:
    """Score a request stream into a Parquet folder, appending each request once."""
    scored = scoring.score_requests(requests, scorer, text, with_band=with_band)
    writer = (
        scored.writeStream.format("parquet")
        .outputMode("append")
        .option("path", output_path)
        .option("checkpointLocation", checkpoint_path)
    )
    return _trigger(writer, interval).start()


def _write_batch(encoded_path: str, quarantine_path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        needed = {*clean.RECORD_KEEP, *FEATURES, OUTCOME, *QUARANTINE_COLUMNS}
        batch = batch.select(*[c for c in batch.columns if c in needed]).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            part = f"{BATCH_COLUMN}={batch_id}"
            clean.encode_records(batch).write.mode("overwrite").parquet(os.path.join(encoded_path, part))
            clean.indefinite(batch).select(*QUARANTINE_COLUMNS).write.mode("overwrite").parquet(
                os.path.join(quarantine_path, part)
            )
        finally:
            batch.unpersist()

    return write


def start_record_encoding(
    records: DataFrame,
    encoded_path: str,
    quarantine_path: str,
    checkpoint_path: str,
    *,
    interval: str | None = None,
) -> StreamingQuery:
    """Encode a record stream into the encoded table and the quarantine table."""
    writer = records.writeStream.foreachBatch(_write_batch(encoded_path, quarantine_path)).option(
        "checkpointLocation", checkpoint_path
    )
    return _trigger(writer, interval).start()


def read_batches(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """The rows written by :func:`start_record_encoding`, without the batch column."""
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(path).drop(BATCH_COLUMN)
