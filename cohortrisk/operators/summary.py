"""Summaries of encoded record tables: counts, prevalence, cross-tabulations.

Every summary groups on a handful of low-cardinality codes, so Spark's
partial (map-side) aggregate reduces each task's rows to a few dozen before
the shuffle; the exchange carries almost nothing however large the input is.
Where a report needs several groupings, they are derived from one fine-grained
aggregate instead of scanning the input once per grouping.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortrisk.spec import AGE, EXPOSURE, FEATURES, FLAGS, LABEL, OUTCOME


def _rows() -> Column:
    return F.count(F.lit(1))


def row_count(encoded: DataFrame) -> DataFrame:
    """One row: ``rows``, the number of rows (0 for an empty table)."""
    return encoded.agg(_rows().alias("rows"))


def outcome_counts(encoded: DataFrame, outcome: str = OUTCOME) -> DataFrame:
    """Rows per outcome value present."""
    return encoded.groupBy(outcome).agg(_rows().alias("count"))


def counts_by(encoded: DataFrame, column: str, outcome: str = OUTCOME) -> DataFrame:
    """Long-form counts by one code and the outcome; empty cells are absent."""
    return encoded.groupBy(column, outcome).agg(_rows().alias("count"))


def flag_prevalence(encoded: DataFrame, flags: Sequence[str] = FLAGS, label: str = LABEL) -> DataFrame:
    """One wide row: mean of each flag code among label-1 rows (``Avg_<flag>``).

    With no positive rows every mean is NULL.
    """
    return encoded.where(F.col(label) == 1).agg(*[F.avg(f).cast("double").alias(f"Avg_{f}") for f in flags])


def segment(encoded: DataFrame, condition: Column, name: str, rest: str = "rest", label: str = LABEL) -> DataFrame:
    """Compare a cohort given by ``condition`` with all other rows.

    Up to two rows (an empty side is absent): cohort, rows, positives,
    positivity.
    """
    cohort = F.when(F.coalesce(condition, F.lit(False)), F.lit(name)).otherwise(F.lit(rest))
    return (
        encoded.groupBy(cohort.alias("cohort"))
        .agg(_rows().alias("rows"), F.sum(label).cast("long").alias("positives"))
        .withColumn("positivity", (F.col("positives") / F.col("rows")).cast("double"))
    )


def _unpivot(df: DataFrame, columns: Sequence[str], name: str, value: str) -> DataFrame:
    """Long form of ``columns``: one row per input row and column."""
    ids = [c for c in df.columns if c not in columns]
    return df.unpivot(ids, list(columns), name, value)


def flag_outcome_counts(encoded: DataFrame, flags: Sequence[str] = FLAGS, outcome: str = OUTCOME) -> DataFrame:
    """Rows by each flag, its code and the outcome: flag, value, outcome, count."""
    long = _unpivot(encoded.select(*flags, outcome), flags, "flag", "value")
    return long.groupBy("flag", "value", outcome).agg(_rows().alias("count"))


def feature_outcome_crosstab(encoded: DataFrame, features: Sequence[str] = FEATURES, label: str = LABEL) -> DataFrame:
    """Rows by each feature, its code and the label: feature, level, label, rows."""
    long = _unpivot(encoded.select(*features, label), features, "feature", "level")
    return long.groupBy("feature", "level", label).agg(_rows().alias("rows"))


def pattern_positivity(encoded: DataFrame, features: Sequence[str] = FEATURES, label: str = LABEL) -> DataFrame:
    """Empirical risk per distinct feature pattern: codes, rows, positives, positivity."""
    return (
        encoded.groupBy(*features)
        .agg(_rows().alias("rows"), F.sum(label).cast("long").alias("positives"))
        .withColumn("positivity", (F.col("positives") / F.col("rows")).cast("double"))
    )


def top_flags(encoded: DataFrame, k: int = 2, flags: Sequence[str] = FLAGS, label: str = LABEL) -> DataFrame:
    """The ``k`` flags most frequent among label-1 rows: rank, flag, prevalence.

    Ties go to the flag name in ascending order; with no positives the result
    is empty. The ranking runs on the one-row prevalence table, never on the
    input rows.
    """
    wide = encoded.where(F.col(label) == 1).agg(
        _rows().alias("_n"), *[F.avg(f).cast("double").alias(f) for f in flags]
    )
    long = _unpivot(wide.where(F.col("_n") > 0), flags, "flag", "prevalence").drop("_n")
    order = Window.orderBy(F.desc("prevalence"), F.asc("flag"))
    ranked = long.withColumn("rank", F.row_number().over(order).cast("int"))
    return ranked.where(F.col("rank") <= k).select("rank", "flag", "prevalence")


def risk_by_level(encoded: DataFrame, column: str = EXPOSURE, baseline: int = 0, label: str = LABEL) -> DataFrame:
    """Positivity per level of ``column`` with difference and ratio to ``baseline``.

    diff and ratio are NULL without a baseline row; ratio is NULL when the
    baseline positivity is 0. The comparison runs on the per-level table
    (one row per level), not on the input rows.
    """
    levels = (
        encoded.groupBy(column)
        .agg(_rows().alias("rows"), F.sum(label).cast("long").alias("positives"))
        .withColumn("positivity", (F.col("positives") / F.col("rows")).cast("double"))
    )
    base = F.max(F.when(F.col(column) == F.lit(baseline), F.col("positivity"))).over(Window.partitionBy())
    return (
        levels.withColumn("_base", base)
        .withColumn("diff", (F.col("positivity") - F.col("_base")).cast("double"))
        .withColumn("ratio", F.try_divide(F.col("positivity"), F.col("_base")).cast("double"))
        .drop("_base")
    )


def clinical_summary(
    encoded: DataFrame,
    flags: Sequence[str] = FLAGS,
    age: str = AGE,
    exposure: str = EXPOSURE,
    outcome: str = OUTCOME,
    label: str = LABEL,
) -> DataFrame:
    """The analysis report as one long table.

    Sections: 'total' (rows), 'outcome' (rows per outcome), 'age' and
    'contact' (rows per code and outcome) and 'prevalence' (mean of each
    flag among label-1 rows). Columns: section, feature, level, outcome, n,
    mean.

    The input is scanned once: one aggregate by (age, exposure, outcome)
    with per-flag sums over positives, then one ``GROUPING SETS`` aggregate
    of that table of at most a dozen rows, whose rows are gathered into a
    single list (bounded by the code domains) and reshaped into the report.
    Every section hangs off the same plan, so no branch re-reads the data,
    and the 'total' row exists even for an empty input.
    """
    pos = F.col(label) == 1
    sums = [f"_s_{i}" for i in range(len(flags))]
    base = encoded.groupBy(age, exposure, outcome).agg(
        _rows().alias("_n"),
        F.sum(F.when(pos, 1).otherwise(0)).cast("long").alias("_pos"),
        *[F.sum(F.when(pos, F.col(f)).otherwise(0)).cast("long").alias(sums[i]) for i, f in enumerate(flags)],
    )
    sets = base.groupingSets([[], [outcome], [age, outcome], [exposure, outcome]], age, exposure, outcome).agg(
        F.grouping_id().alias("_g"),
        F.sum("_n").alias("_n"),
        F.sum("_pos").alias("_pos"),
        *[F.sum(c).alias(c) for c in sums],
    )
    cells = sets.agg(F.collect_list(F.struct(age, exposure, outcome, "_g", "_n", "_pos", *sums)).alias("_c"))
    c = F.col("_c")
    null_s, null_i, null_l, null_d = (F.lit(None).cast(t) for t in ("string", "int", "long", "double"))

    def row(section, feature, level, out, n, mean):
        return F.struct(
            F.lit(section).alias("section"),
            feature.cast("string").alias("feature"),
            level.cast("int").alias("level"),
            out.cast("string").alias("outcome"),
            n.cast("long").alias("n"),
            mean.cast("double").alias("mean"),
        )

    # grouping_id bits follow (age, exposure, outcome); a set bit is a rolled-up column.
    every = F.filter(c, lambda x: x["_g"] == 7)

    def total_of(field):
        return F.aggregate(every, F.lit(0).cast("long"), lambda acc, x: acc + x[field])

    parts = [
        F.array(row("total", null_s, null_i, null_s, total_of("_n"), null_d)),
        F.transform(F.filter(c, lambda x: x["_g"] == 6), lambda x: row("outcome", null_s, null_i, x[outcome], x["_n"], null_d)),
        F.transform(F.filter(c, lambda x: x["_g"] == 2), lambda x: row("age", F.lit(age), x[age], x[outcome], x["_n"], null_d)),
        F.transform(
            F.filter(c, lambda x: x["_g"] == 4), lambda x: row("contact", F.lit(exposure), x[exposure], x[outcome], x["_n"], null_d)
        ),
        F.array(
            *[
                row("prevalence", F.lit(f), null_i, null_s, null_l, F.try_divide(total_of(sums[i]).cast("double"), total_of("_pos").cast("double")))
                for i, f in enumerate(flags)
            ]
        ),
    ]
    return cells.select(F.explode(F.concat(*parts)).alias("r")).select("r.*")
