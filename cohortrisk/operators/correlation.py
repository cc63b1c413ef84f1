"""Pearson correlations of encoded columns.

All pairs come out of a single aggregate, so the input is read once and each
task sends at most a few hundred partial rows to the final aggregate. A constant
column has zero variance and gets a NULL correlation, instead of the
division error that ANSI mode raises for ``corr``.
"""

from __future__ import annotations

import math
from typing import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortrisk.spec import FEATURES, LABEL


def _clamp(c: Column) -> Column:
    """Clip rounding overshoot to [-1, 1]; NULL stays NULL (``greatest`` would skip it)."""
    return F.when(c.isNotNull(), F.least(F.lit(1.0), F.greatest(F.lit(-1.0), c)))


def _moments(df: DataFrame, cols: Sequence[str], pairs: Sequence[tuple[str, str]], codes: bool) -> DataFrame:
    """One row per pair: a, b, corr and the row count _n, from one global aggregate.

    ``codes`` promises integers of a few levels that are never NULL, as the
    encoders give. Their rows are counted by distinct pattern in one aggregate,
    and exact integer sums (count, sum x, sum x*y) run over the few patterns.
    Other columns use Spark's running moments over the rows where both columns
    have a value, which neither overflow nor lose precision when a mean is large.
    """
    if codes:
        return _pattern_correlations(df, cols, pairs)
    idx = {c: i for i, c in enumerate(cols)}
    aggs, cells = {}, []
    for a, b in pairs:
        i, j = sorted((idx[a], idx[b]))
        x, y = (F.col(cols[k]).cast("double") for k in (i, j))
        aggs[f"m{i}_{j}"] = F.covar_pop(x, y)
        aggs[f"v{i}_{j}"], aggs[f"w{i}_{j}"] = F.var_pop(F.when(y.isNotNull(), x)), F.var_pop(F.when(x.isNotNull(), y))
        fields = f"m{i}_{j} AS ab, v{i}_{j} AS aa, w{i}_{j} AS bb"
        cells.append(f"struct({idx[a]} AS i, {idx[b]} AS j, {fields})")
    stats = df.agg(F.count(F.lit(1)).alias("_n"), *[c.alias(name) for name, c in aggs.items()])
    # One expression text for all pairs: building them as columns takes longer than the query.
    long = stats.select("_n", F.expr(f"explode(array({', '.join(cells)})) AS p")).select("_n", "p.*")
    ab, aa, bb = F.col("ab"), F.col("aa"), F.col("bb")
    same = F.col("i") == F.col("j")
    value = F.when(same & (aa > 0), F.lit(1.0)).when(~same & (aa > 0) & (bb > 0), _clamp(ab / (F.sqrt(aa) * F.sqrt(bb))))
    names = F.array(*[F.lit(c) for c in cols])
    return long.select(names[F.col("i")].alias("a"), names[F.col("j")].alias("b"), value.alias("corr"), "_n")


def _pattern_correlations(df: DataFrame, cols: Sequence[str], pairs: Sequence[tuple[str, str]]) -> DataFrame:
    """As :func:`_moments`, from the counts of distinct patterns of codes, whose number the codes bound."""
    counts = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_rows")).collect()
    n, values = sum(r["_rows"] for r in counts), {c: [int(r[c]) for r in counts] for c in cols}
    weights = [r["_rows"] for r in counts]

    def spread(a: str, b: str) -> float:
        """n² times the covariance; sums of whole numbers are exact at any size."""
        x, y = values[a], values[b]
        return float(n * sum(w * u * v for w, u, v in zip(weights, x, y)) - sum(w * u for w, u in zip(weights, x)) * sum(w * v for w, v in zip(weights, y)))

    own, rows = {c: spread(c, c) for c in cols}, []
    for a, b in pairs:
        known = own[a] > 0 and own[b] > 0
        value = 1.0 if a == b else max(-1.0, min(1.0, spread(a, b) / (math.sqrt(own[a]) * math.sqrt(own[b])))) if known else None
        rows.append((a, b, value if known else None, n))
    return df.sparkSession.createDataFrame(rows, "a string, b string, corr double, _n long")


def corr_matrix(df: DataFrame, columns: Sequence[str] = FEATURES + (LABEL,), *, codes: bool = False) -> DataFrame:
    """All ordered pairs: feature_a, feature_b, corr (NULL for a constant column or no rows).

    Each pair uses the rows where both columns have a value. ``codes`` says
    that all columns hold small integers and no NULL, which is faster.
    """
    cols = list(columns)
    found = _moments(df, cols, [(a, b) for a in cols for b in cols], codes)
    return found.select(F.col("a").alias("feature_a"), F.col("b").alias("feature_b"), "corr")


def corr_with(
    df: DataFrame, target: str = LABEL, columns: Sequence[str] = FEATURES, *, rows_as: str | None = None, codes: bool = False
) -> DataFrame:
    """Correlation of each column (and the target itself) with ``target``: feature, corr.

    With ``rows_as`` the number of input rows is added under that name, from
    the same aggregate. ``codes`` is as in :func:`corr_matrix`.
    """
    cols = [c for c in columns if c != target] + [target]
    out = _moments(df, cols, [(c, target) for c in cols], codes).select(F.col("a").alias("feature"), "corr", "_n")
    return out.withColumnRenamed("_n", rows_as) if rows_as else out.drop("_n")


def rank_correlations(corr: DataFrame) -> DataFrame:
    """Add ``rank``: 1 for the largest signed corr, NULL corr last, ties by name.

    The window runs over the small correlation table (one row per column).
    """
    order = Window.orderBy(F.desc_nulls_last("corr"), F.asc("feature"))
    return corr.withColumn("rank", F.row_number().over(order).cast("int"))


def label_corr_ranking(df: DataFrame, label: str = LABEL, features: Sequence[str] = FEATURES, *, codes: bool = False) -> DataFrame:
    """Each feature's correlation with the label, label included, ranked by signed value."""
    return rank_correlations(corr_with(df, label, features, codes=codes))


def weak_features(df: DataFrame, threshold: float, label: str = LABEL, features: Sequence[str] = FEATURES) -> DataFrame:
    """Features whose absolute correlation with the label is below ``threshold`` (or NULL)."""
    corr = corr_with(df, label, features).where(F.col("feature") != label)
    return corr.where(F.col("corr").isNull() | (F.abs("corr") < threshold))
