"""Cleaning and encoding of raw record tables.

Each function maps a DataFrame to a DataFrame and adds only projections and
filters to the plan: no shuffle, no Python. Catalyst collapses the chain into
one filter and one projection next to the scan, and the outcome filter reaches
the Parquet reader as a pushed ``IN`` predicate.
"""

from __future__ import annotations

from typing import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortrisk.functions.codes import is_definite, is_recognised, label_code, token_code
from cohortrisk.spec import RECORD_CODES, RecordCodes

RECORD_KEEP = ("record_id", "received_at")


def definite(df: DataFrame, codes: RecordCodes = RECORD_CODES) -> DataFrame:
    """Rows whose outcome is exactly positive or negative; everything else is dropped."""
    return df.where(F.col(codes.outcome).isin(codes.positive, codes.negative))


def indefinite(df: DataFrame, codes: RecordCodes = RECORD_CODES) -> DataFrame:
    """Exactly the rows that ``definite`` drops, NULL outcomes included."""
    return df.where(~is_definite(codes.outcome, codes.positive, codes.negative))


def with_label(df: DataFrame, codes: RecordCodes = RECORD_CODES) -> DataFrame:
    """Add the 0/1 label column (1 for the positive outcome)."""
    return df.withColumn(codes.label, label_code(codes.outcome, codes.positive))


def feature_codes(codes: RecordCodes = RECORD_CODES, features: Iterable[str] | None = None) -> dict[str, Column]:
    """Encoder expression per feature column, keyed by the column name."""
    names = list(features) if features is not None else list(codes.features)
    return {
        name: token_code(name, codes.codes[name], ignore_case=codes.ignore_case, default=codes.default)
        for name in names
    }


def encode_features(df: DataFrame, codes: RecordCodes = RECORD_CODES, features: Iterable[str] | None = None) -> DataFrame:
    """Replace raw feature columns by their integer codes, in one projection."""
    return df.withColumns(feature_codes(codes, features))


def encode_records(
    df: DataFrame,
    codes: RecordCodes = RECORD_CODES,
    *,
    keep: Sequence[str] = RECORD_KEEP,
    features: Sequence[str] | None = None,
) -> DataFrame:
    """The cleaning step: keep definite outcomes, add the label, encode the features.

    Output columns: ``keep``, the features in order, the raw outcome, label.
    Repeated rows stay repeated.
    """
    names = list(features) if features is not None else list(codes.features)
    enc = feature_codes(codes, names)
    return definite(df, codes).select(
        *[F.col(k) for k in keep],
        *[enc[n].alias(n) for n in names],
        F.col(codes.outcome),
        label_code(codes.outcome, codes.positive).alias(codes.label),
    )


def code_domain(codes: RecordCodes = RECORD_CODES, features: Iterable[str] | None = None) -> dict[str, list[int]]:
    """Every code each feature encoder can produce (its default included)."""
    names = list(features) if features is not None else list(codes.features)
    return {n: sorted({codes.default, *codes.codes[n].values()}) for n in names}


def assemble_array(features: Sequence[str], out: str = "features") -> Column:
    """The feature codes as one ordered ``array<double>`` (never NULL)."""
    return F.array(*[F.col(f).cast("double") for f in features]).alias(out)


def unrecognised_tokens(df: DataFrame, codes: RecordCodes = RECORD_CODES) -> DataFrame:
    """Profile of raw values that no encoder recognises, per column.

    For every feature column and the outcome column, each distinct raw value
    (byte-equal, NULL included) that is not a recognised token, with the
    number of rows carrying it. Each row contributes a short array of its
    unrecognised (column, value) pairs, which is exploded and counted; the
    partial aggregate collapses frequent values such as ``None`` map-side.
    """
    pairs = []
    for name in codes.features:
        bad = ~is_recognised(name, codes.recognised[name], ignore_case=codes.ignore_case)
        pairs.append(F.when(bad, F.struct(F.lit(name).alias("column"), F.col(name).cast("string").alias("value"))))
    bad_outcome = ~is_definite(codes.outcome, codes.positive, codes.negative)
    pairs.append(
        F.when(
            bad_outcome,
            F.struct(F.lit(codes.outcome).alias("column"), F.col(codes.outcome).cast("string").alias("value")),
        )
    )
    found = F.filter(F.array(*pairs), lambda x: x.isNotNull())
    return (
        df.select(F.explode(found).alias("p"))
        .groupBy(F.col("p.column").alias("column"), F.col("p.value").alias("value"))
        .agg(F.count(F.lit(1)).alias("rows"))
    )
