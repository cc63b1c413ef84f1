"""Running totals over a whole table in a given order, without a single-task sort."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..workspace import materialize


def running_total(df: DataFrame, order: list[Column], value: str, purpose: str) -> DataFrame:
    """``df`` with ``before``: the sum of ``value`` (a long, null as 0) over all rows that stand earlier in ``order``.

    Rows are range-partitioned and each partition is summed by itself; only one
    total a partition is then summed in order. Rows that tie in ``order`` stand
    in any order, which the written table fixes. The result is read from a
    table in the shared folder, so later steps all see the same order.
    """
    schema = df.withColumns({"part": F.lit(0), "before": F.lit(0).cast("long")}).schema

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, total = TaskContext.get().partitionId(), 0
        for batch in batches:
            values = batch.column(value).fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64)
            ends = total + np.cumsum(values)
            more = [pa.array(np.full(len(values), part, np.int32)), pa.array(ends - values)]
            yield pa.RecordBatch.from_arrays([*batch.columns, *more], names=[*batch.schema.names, "part", "before"])
            total = int(ends[-1]) if len(ends) else total

    stored = materialize(df.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(add, schema), purpose)
    return stored.join(F.broadcast(part_starts(stored, F.sum(value))), "part").withColumn("before", F.col("before") + F.col("base")).drop("part", "base")


def part_starts(stored: DataFrame, total: Column) -> DataFrame:
    """``part`` and ``base``, the sum of ``total`` over the partitions before it: one row a partition, whatever the table's size."""
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    totals = stored.groupBy("part").agg(total.alias("total"))
    return totals.select("part", F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("base"))
