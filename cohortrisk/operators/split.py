"""Repeatable random splits, approximate (Bernoulli) or with exact sizes.

Every row gets a uniform *draw*: 53 bits of ``xxhash64(salt, seed, key)``.
The key is a row identity that does not depend on partitioning (the source
file and row position from ``read_table(row_key=True)``), so the same seed
on the same input always gives the same assignment, and rows that repeat
exactly still draw independently.

Exact sizes ("hold out ceil(f * n) rows, shared among labels by largest
remainder") mean that the rows of each label up to a certain rank by draw are
held out. Ranking a whole class would push it through one task, so only the
row *at* that rank is looked up, and every row is compared with it:

1. count the rows of each label by the leading bits of their draw. That gives
   the ranks to cut at, and the range of draws in which each lies;
2. rank the rows in those ranges, one in ``1 << RANGE_BITS`` each, and keep the
   draw and key of the one at the cut.

The result is a projection of the input: one scan, no shuffle, no window.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from fractions import Fraction
from typing import Any, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortrisk.spec import LABEL
from cohortrisk.workspace import materialize

DRAW_BITS = 53
DRAW_SPAN = 1 << DRAW_BITS
STRATA = (0, 1)
#: Leading bits of the draw by which rows are counted; that many counts for each stratum reach the driver.
RANGE_BITS = 14


def draw(key: Sequence[str], seed: int, salt: str) -> Column:
    """A uniform integer in [0, 2**53) per row, from the key, seed and salt."""
    h = F.xxhash64(F.lit(salt), F.lit(int(seed)), *[F.col(k) for k in key])
    return F.shiftrightunsigned(h, 64 - DRAW_BITS)


def random_split(
    df: DataFrame,
    key: Sequence[str],
    weights: Sequence[tuple[str, float]] = (("train", 0.8), ("test", 0.2)),
    *,
    seed: int = 42,
    salt: str = "random-split",
    out: str = "split",
) -> DataFrame:
    """Assign each row to a part with the given probabilities, independently.

    Sizes are approximate (binomial), as with ``DataFrame.randomSplit``, but
    the assignment is a pure function of the key and seed.
    """
    total = sum(w for _, w in weights)
    u = draw(key, seed, salt).cast("double") / F.lit(float(DRAW_SPAN))
    expr = None
    acc = 0.0
    for name, w in weights[:-1]:
        acc += w / total
        expr = F.when(u < F.lit(acc), F.lit(name)) if expr is None else expr.when(u < F.lit(acc), F.lit(name))
    last = F.lit(weights[-1][0])
    return df.withColumn(out, last if expr is None else expr.otherwise(last))


def training_sample(train: DataFrame, max_rows: int, shards: int, key: Sequence[str]) -> DataFrame:
    """About ``max_rows`` of the rows (all, if there are fewer), in ``shards`` partitions sorted by key."""
    share = min(1.0, max_rows / max(1, train.count()))
    drawn = F.pmod(F.xxhash64(F.lit("training-sample"), *key), F.lit(1 << 30)) < int(share * (1 << 30))
    return train.where(drawn).repartition(shards, *key).sortWithinPartitions(*key)


def holdout_quota(counts: Mapping[Any, int], fraction: float | Fraction | str) -> dict[Any, int]:
    """Exact per-stratum sizes of a holdout of ``fraction``.

    The holdout has ceil(fraction * n) rows; each stratum gets the floor of
    its proportional share and the leftovers go to the largest remainders,
    ties to the smaller stratum key. Arithmetic is exact (fractions).
    """
    f = Fraction(str(fraction)) if not isinstance(fraction, Fraction) else fraction
    n = sum(counts.values())
    if n == 0:
        return {k: 0 for k in counts}
    total = math.ceil(f * n)
    shares = {k: Fraction(total * c, n) for k, c in counts.items()}
    quota = {k: math.floor(s) for k, s in shares.items()}
    left = total - sum(quota.values())
    order = sorted(counts, key=lambda k: (-(shares[k] - quota[k]), _sort_key(k)))
    for k in order[:left]:
        quota[k] += 1
    return quota


def _sort_key(k: Any) -> tuple:
    return (k is None, k)


def stratum_counts(df: DataFrame, stratum: Column) -> dict[int, int]:
    """Rows of stratum 0 and of stratum 1, from one global aggregate."""
    row = df.agg(*[F.count_if(stratum == s).alias(f"n{s}") for s in STRATA]).first()
    return {s: row[f"n{s}"] for s in STRATA}


@dataclass(frozen=True)
class DrawCounts:
    """Rows of stratum 0 and of stratum 1 by the leading bits of their draw."""

    by_range: dict[int, dict[int, int]]

    @property
    def rows(self) -> dict[int, int]:
        return {s: sum(n.values()) for s, n in self.by_range.items()}

    def locate(self, stratum: int, rank: int) -> tuple[int, int]:
        """The range that holds the row of this rank (from 1), and the row's rank inside it."""
        for place, n in sorted(self.by_range[stratum].items()):
            if rank <= n:
                return place, rank
            rank -= n
        raise ValueError("the stratum has fewer rows")


def draw_range(key: Sequence[str], seed: int, salt: str) -> Column:
    """Leading bits of a row's draw."""
    return F.shiftright(draw(key, seed, salt), DRAW_BITS - RANGE_BITS)


def draw_counts(df: DataFrame, stratum: Column, key: Sequence[str], seed: int, salt: str) -> DrawCounts:
    """Count the rows of both strata by range of draws, in one pass."""
    return _as_counts(df.groupBy(stratum.alias("_s"), draw_range(key, seed, salt).alias("_r")).agg(F.count(F.lit(1)).alias("_n")))


def _as_counts(counted: DataFrame) -> DrawCounts:
    by_range: dict[int, dict[int, int]] = {s: {} for s in STRATA}
    for r in counted.where(F.col("_s").isin(*STRATA)).collect():
        by_range[r["_s"]][r["_r"]] = r["_n"]
    return DrawCounts(by_range)


def _rows_at(rows: DataFrame, key: Sequence[str], places: Sequence[tuple[int, int, int]]) -> list:
    """Draw and key of the row at each place (stratum, range, rank inside it). ``rows`` has ``_s``, ``_r``, ``_draw`` and the key."""
    if not places:
        return []
    inside = [F.when((F.col("_s") == s) & (F.col("_r") == r), F.lit(i)) for i, (s, r, _) in enumerate(places)]
    members = rows.select("*", F.explode(F.array_compact(F.array(*inside))).alias("_cut"))
    wanted = F.element_at(F.array(*[F.lit(rank) for *_, rank in places]), F.col("_cut") + 1)
    rank = F.row_number().over(Window.partitionBy("_cut").orderBy("_draw", *key))
    return members.withColumn("_rank", rank).where(F.col("_rank") == wanted).orderBy("_cut").collect()


def _places(cuts: Mapping[int, Sequence[int]], counts: DrawCounts) -> list[tuple[int, int, int, int]]:
    """Stratum, range, rank inside it and rank of every cut that has rows on both sides."""
    return [(s, *counts.locate(s, c), c) for s, ranks in cuts.items() for c in ranks if 0 < c < counts.rows[s]]


def _keyed(df: DataFrame, stratum: Column, key: Sequence[str], seed: int, salt: str) -> DataFrame:
    return df.select(stratum.alias("_s"), draw_range(key, seed, salt).alias("_r"), draw(key, seed, salt).alias("_draw"), *key)


def segment_by_rank(
    df: DataFrame,
    stratum: Column,
    key: Sequence[str],
    cuts: Mapping[int, Sequence[int]],
    counts: DrawCounts,
    *,
    seed: int,
    salt: str,
) -> Column:
    """A row's segment by its rank within its stratum, as a comparison with the rows at the cuts.

    ``cuts[s]`` holds ascending ranks; ``counts`` is from :func:`draw_counts`. A
    row of rank r (1-based, by draw, then key) gets the number of cuts c with
    r > c. The key must be unique. Rows of a stratum without cuts, a null one
    included, get NULL.
    """
    places = _places(cuts, counts)
    edges = _rows_at(_keyed(df, stratum, key, seed, salt), key, [p[:3] for p in places])
    return _compared(df, stratum, key, cuts, places, edges, seed, salt)


def _compared(df: DataFrame, stratum: Column, key: Sequence[str], cuts: Mapping[int, Sequence[int]], places: list, edges: list, seed: int, salt: str) -> Column:
    """Segments by comparison with the rows ``edges`` at the cuts ``places``."""
    d, segment = draw(key, seed, salt), F.lit(None).cast("int")
    own = F.struct(*[F.col(k).alias(k) for k in key])
    for s, ranks in cuts.items():
        passed = F.lit(sum(c <= 0 for c in ranks))
        for (of, *_), edge in zip(places, edges, strict=True):
            if of == s:
                at = F.struct(*[F.lit(edge[k]).cast(df.schema[k].dataType).alias(k) for k in key])
                passed = passed + ((d > edge["_draw"]) | ((d == edge["_draw"]) & (own > at))).cast("int")
        segment = F.when(stratum == s, passed).otherwise(segment)
    return segment


def _named(segment: Column, names: Sequence[str]) -> Column:
    return F.when(segment.isNotNull(), F.element_at(F.array(*[F.lit(n) for n in names]), segment + 1))


def stratified_holdout(
    df: DataFrame,
    key: Sequence[str],
    fraction: float = 0.2,
    *,
    stratum: str = LABEL,
    seed: int = 42,
    names: tuple[str, str] = ("test", "train"),
    salt: str = "holdout",
    out: str = "split",
) -> DataFrame:
    """Hold out ceil(fraction * n) rows with exact quotas for the strata 0 and 1.

    The held-out rows get ``names[0]``, the rest ``names[1]``. Rows of any
    other stratum, a null one included, are not part of the split and get NULL.
    """
    counts = draw_counts(df, F.col(stratum), key, seed, salt)
    cuts = {s: [n] for s, n in holdout_quota(counts.rows, fraction).items()}
    segment = segment_by_rank(df, F.col(stratum), key, cuts, counts, seed=seed, salt=salt)
    return df.withColumn(out, _named(segment, names))


def three_way_sizes(counts: Mapping[Any, int], test: float = 0.2, validation: float = 0.25) -> tuple[dict, dict, dict]:
    """Per-stratum test, validation and train sizes of the nested stratified holdouts."""
    q_test = holdout_quota(counts, test)
    rest = {k: counts[k] - q_test[k] for k in counts}
    q_val = holdout_quota(rest, validation)
    train = {k: rest[k] - q_val[k] for k in counts}
    return q_test, q_val, train


def three_way_split(
    df: DataFrame,
    key: Sequence[str],
    test: float = 0.2,
    validation: float = 0.25,
    *,
    stratum: str = LABEL,
    seed: int = 42,
    salt: str = "holdout",
    out: str = "split",
) -> DataFrame:
    """Stratified test holdout, then a stratified validation holdout of the rest.

    Both cuts use the same draw order: within a stratum the first q_test
    rows are test, the next q_val validation, the rest train. That is a
    uniformly random validation choice among the non-test rows, so one
    order serves both holdouts.
    """
    counts = draw_counts(df, F.col(stratum), key, seed, salt)
    q_test, q_val, _ = three_way_sizes(counts.rows, test, validation)
    cuts = {s: [q_test[s], q_test[s] + q_val[s]] for s in STRATA}
    segment = segment_by_rank(df, F.col(stratum), key, cuts, counts, seed=seed, salt=salt)
    return df.withColumn(out, _named(segment, ("test", "validation", "train")))


def nested_sizes(counts: Mapping[Any, int], test: float = 0.2, validation: float = 0.2) -> tuple[dict, int, int]:
    """Per-stratum test sizes, then the unstratified validation and train totals."""
    q_test = holdout_quota(counts, test)
    m = sum(counts.values()) - sum(q_test.values())
    q_val = holdout_quota({None: m}, validation)[None]
    return q_test, q_val, m - q_val


def plain_holdout(
    df: DataFrame,
    key: Sequence[str],
    fraction: float = 0.2,
    *,
    seed: int = 42,
    names: tuple[str, str] = ("validation", "train"),
    salt: str = "validation",
    out: str = "split",
) -> DataFrame:
    """Hold out exactly ceil(fraction * n) rows, whatever their label."""
    counts = draw_counts(df, F.lit(0), key, seed, salt)
    segment = segment_by_rank(df, F.lit(0), key, {0: [holdout_quota(counts.rows, fraction)[0]]}, counts, seed=seed, salt=salt)
    return df.withColumn(out, _named(segment, names))


def nested_split(
    df: DataFrame,
    key: Sequence[str],
    test: float = 0.2,
    validation: float = 0.2,
    *,
    stratum: str = LABEL,
    seed: int = 42,
    out: str = "split",
) -> DataFrame:
    """Stratified test holdout, then an unstratified validation cut of the rest.

    The validation cut uses its own salt, so it is independent of the test cut.
    The pass that looks for the rows at the test cut also counts the rest by
    their second draw; only rows close to the test cut stay single in that table.
    """
    label = F.col(stratum)
    counts = draw_counts(df, label, key, seed, "holdout")
    q_test, n_val, _ = nested_sizes(counts.rows, test, validation)
    cuts = {s: [q_test[s]] for s in STRATA}
    places = _places(cuts, counts)

    first = _keyed(df, label, key, seed, "holdout").withColumn("_second", draw_range(key, seed, "validation"))
    near = F.lit(False)
    left = F.lit(False)
    for s, (quota,) in cuts.items():
        at = next((r for of, r, *_ in places if of == s), -1 if quota <= 0 else 1 << RANGE_BITS)
        near, left = near | ((F.col("_s") == s) & (F.col("_r") == at)), left | ((F.col("_s") == s) & (F.col("_r") >= at))
    single = ["_s", "_r", "_draw", *key]
    table = first.where(left).groupBy("_second", *(F.when(near, F.col(c)).alias(c) for c in single)).agg(F.count(F.lit(1)).alias("_n"))
    table = materialize(table, "holdout-counts")
    edges = _rows_at(table.where("_s IS NOT NULL"), key, [p[:3] for p in places])
    held = _compared(df, label, key, cuts, places, edges, seed, "holdout")

    # Rows near the cut are compared with the row at it, as all rows are in the end.
    beyond = F.col("_s").isNull()
    for (s, *_), edge in zip(places, edges, strict=True):
        at = F.struct(F.lit(edge["_draw"]).alias("_draw"), *[F.lit(edge[k]).cast(df.schema[k].dataType).alias(k) for k in key])
        beyond = beyond | ((F.col("_s") == s) & (F.struct("_draw", *key) > at))
    rest = _as_counts(table.where(beyond).groupBy(F.lit(0).alias("_s"), F.col("_second").alias("_r")).agg(F.sum("_n").alias("_n")))
    second = segment_by_rank(df.where(held == 1), F.lit(0), key, {0: [n_val]}, rest, seed=seed, salt="validation")
    return df.withColumn(out, F.when(held == 0, "test").when(held == 1, _named(second, ("validation", "train"))))
