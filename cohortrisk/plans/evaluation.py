"""Metric, banding and request-scoring queries with the fixed linear scorer.

The stand-in scorer has closed-form probabilities, so these queries check the
metric and scoring operators themselves; the trained-model queries in
:mod:`cohortrisk.plans.models` reuse the same operators.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortrisk.operators import metrics, scoring
from cohortrisk.plans.records import encoded_records
from cohortrisk.sources.tables import read_requests
from cohortrisk.spec import SHORT_ANSWER, STAND_IN_SCORER


def stand_in_scored(spark: SparkSession, folder: str, *, row_key: bool = False) -> DataFrame:
    """Encoded definite records with the stand-in scorer's p_positive and prediction."""
    return metrics.score_linear(encoded_records(spark, folder, row_key=row_key), STAND_IN_SCORER)


def accuracy(spark: SparkSession, folder: str) -> DataFrame:
    """Rows and accuracy of the stand-in scorer over all definite records."""
    return metrics.accuracy(stand_in_scored(spark, folder))


def log_loss(spark: SparkSession, folder: str) -> DataFrame:
    """Rows, mean cross-entropy and accuracy of the stand-in scorer over definite records."""
    return metrics.log_loss(stand_in_scored(spark, folder))


def class_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per-class precision, recall, F1 and support of the stand-in scorer."""
    return metrics.class_report(stand_in_scored(spark, folder))


def confusion_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per (label, predicted class) pair of the stand-in scorer."""
    return metrics.confusion_counts(stand_in_scored(spark, folder))


def risk_bands(spark: SparkSession, folder: str) -> DataFrame:
    """Forest and network risk bands and the confidence text of every definite record."""
    scored = scoring.risk_bands(stand_in_scored(spark, folder))
    return scored.select("record_id", "received_at", "p_positive", "forest_band", "network_band", "confidence")


def encode_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Symptom-form requests as the eight record feature codes (case-sensitive form rules)."""
    return scoring.encode_requests(read_requests(spark, folder))


def stand_in_scorer(df: DataFrame) -> DataFrame:
    """Scorer callable for request tables: adds the stand-in p_positive and prediction."""
    return metrics.score_linear(df, STAND_IN_SCORER)


def score_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Requests encoded, scored with the stand-in scorer, banded and phrased."""
    return scoring.score_requests(read_requests(spark, folder), stand_in_scorer, SHORT_ANSWER, with_band=True)
