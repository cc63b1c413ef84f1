"""Requests per hour, right at any time however late and however often they arrive.

Each request number counts once, in the hour in which it was first sent, and as
high if any of its rows is. A late row can thus move a request to an earlier hour
or make it high. The stream keeps two values per request number and writes what
changes in the hourly counts: ``+1`` for the new hour, ``-1`` for the old. The file
sink takes each change exactly once, and the hourly table is their sum.

The values of many request numbers are kept together as arrays, in a fixed number
of groups. A group's new rows are compared with its state at once, so Python is
called once for each group that has new rows, however many requests there are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

HOUR_MICROS = 3_600_000_000
CHANGES = "hour long, requests int, high_requests int"
#: Groups of request numbers. A stream finds its state by them, so a new number needs a new checkpoint folder.
GROUPS = 1 << 14
#: Stands for the time of a row without one; its hour is null.
NO_TIME = (1 << 63) - 1


def _merged(*entries: np.ndarray) -> np.ndarray:
    """Request numbers, ascending, with their earliest time and whether any entry is high, as three rows."""
    every = np.concatenate(entries, axis=1)
    request, sent, high = every[:, np.argsort(every[0])]
    first = np.flatnonzero(np.concatenate([[True], request[1:] != request[:-1]]))
    return np.stack([request[first], np.minimum.reduceat(sent, first), np.maximum.reduceat(high, first)])


def _changes(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    before = np.frombuffer(state.get[0], np.int64).reshape(3, -1) if state.exists else np.zeros((3, 0), np.int64)
    new = before[:, :0]
    for rows in batches:
        new = _merged(new, rows[["request", "sent", "high"]].to_numpy(np.int64).T)
    after = _merged(before, new)
    if np.array_equal(before, after):
        return
    state.update((after.tobytes(),))
    hours, nth = np.unique(np.concatenate([after[1], before[1]]) // HOUR_MICROS, return_inverse=True)
    requests = np.bincount(nth, np.repeat([1, -1], [after.shape[1], before.shape[1]])).astype(np.int32)
    high_requests = np.bincount(nth, np.concatenate([after[2], -before[2]])).astype(np.int32)
    changed = (requests != 0) | (high_requests != 0)
    if changed.any():
        yield pd.DataFrame({"hour": hours[changed], "requests": requests[changed], "high_requests": high_requests[changed]})


def start_hourly_counts(scored: DataFrame, output_path: str, checkpoint_path: str, *, interval: str | None = None) -> StreamingQuery:
    """Follow a stream of scored requests (``request_id``, ``submitted_at``, ``prediction``) and append changes to ``output_path``.

    The number of shuffle partitions at the first start holds for good. State
    grows by 24 bytes with each request number, as a row may arrive at any time;
    for very many, set the session's state store to RocksDB, which keeps it on disk.
    """
    rows = scored.select(
        # Null is a request number of its own, in a group of its own.
        F.when(F.col("request_id").isNotNull(), F.pmod(F.xxhash64("request_id"), F.lit(GROUPS))).alias("group"),
        F.coalesce("request_id", F.lit(0)).alias("request"),
        F.coalesce(F.unix_micros("submitted_at"), F.lit(NO_TIME)).alias("sent"),
        F.coalesce("prediction", F.lit(0)).cast("long").alias("high"),
    )
    changes = rows.groupBy("group").applyInPandasWithState(_changes, CHANGES, "requests binary", "append", GroupStateTimeout.NoTimeout)
    changes = changes.withColumn("hour", F.when(F.col("hour") != NO_TIME // HOUR_MICROS, F.col("hour")))
    writer = changes.writeStream.format("parquet").outputMode("append").option("path", output_path).option("checkpointLocation", checkpoint_path)
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return writer.trigger(**trigger).start()


def hourly_counts(changes: DataFrame) -> DataFrame:
    """``hour`` (its start), ``requests`` and ``high_requests`` of every hour with requests."""
    found = changes.groupBy("hour").agg(F.sum("requests").alias("requests"), F.sum("high_requests").alias("high_requests")).where("requests > 0")
    return found.select(F.timestamp_seconds(F.col("hour") * 3_600).alias("hour"), "requests", "high_requests")
