"""Exact quantiles of groups of any size, without sorting a group.

Values are counted by their leading bits. The range that holds the wanted rank
is split by the next bits, and so on until it is a single value. A group's rows
never meet in one task: only counts of at most ``1 << STEP_BITS`` ranges do.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortrisk.workspace import materialize

STEP_BITS = 12


def exact_quantiles(values: DataFrame, group: str, value: str, count: str, percents: Sequence[int]) -> DataFrame:
    """``group`` and ``p<percent>`` for each of ``percents``: the least value that this share of the group's values don't exceed.

    ``value`` is a whole number of at least 0 and occurs ``count`` times; several rows of
    one value add up. A null group is a group. ``values`` is read once for every
    ``STEP_BITS`` bits of the largest value and once more, so hand over a stored table.
    """
    largest = values.agg(F.max(value)).first()[0] or 0
    shift = max(0, int(largest).bit_length() - STEP_BITS)
    own = values.select(F.col(group).alias("_group"), F.col(value).alias("_value"), F.col(count).alias("_count"))

    def holding(ranges: DataFrame) -> DataFrame:
        """The range that holds each wanted rank, and the rank inside it."""
        reached = F.sum("n").over(Window.partitionBy(group, "percent").orderBy("next"))
        held = ranges.withColumn("before", reached - F.col("n")).where((F.col("before") < F.col("rank")) & (F.col("before") + F.col("n") >= F.col("rank")))
        return materialize(held.select(group, "percent", (F.col("rank") - F.col("before")).alias("rank"), F.col("next").alias("prefix")), "quantile-ranges")

    # All rows take part in the first step, so they are counted before the ranks join them.
    counted = own.groupBy(F.col("_group").alias(group), F.shiftright("_value", shift).alias("next")).agg(F.sum("_count").alias("n"))
    totals = counted.withColumn("total", F.sum("n").over(Window.partitionBy(group)))
    ranks = totals.select(group, "next", "n", "total", F.explode(F.array(*map(F.lit, percents))).alias("percent"))
    found = holding(ranks.withColumn("rank", F.expr("(total * percent + 99) div 100")))
    while shift:
        inside = F.col("_group").eqNullSafe(F.col(group)) & (F.shiftright("_value", shift) == F.col("prefix"))
        shift = max(0, shift - STEP_BITS)
        found = holding(own.join(found, inside).groupBy(group, "percent", "rank", F.shiftright("_value", shift).alias("next")).agg(F.sum("_count").alias("n")))
    return found.groupBy(group).agg(*(F.max(F.when(F.col("percent") == p, F.col("prefix"))).alias(f"p{p}") for p in percents))
