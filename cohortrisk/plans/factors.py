"""Which answers matter: adjusted odds of each feature, features chosen by what they add, and what moved a single answer."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortrisk.operators import clean, explain, factors, scoring
from cohortrisk.plans import models
from cohortrisk.plans.records import encoded_records
from cohortrisk.sources.tables import read_requests
from cohortrisk.spec import FEATURES


def risk_factor_odds(spark: SparkSession, folder: str) -> DataFrame:
    """Odds ratio of each feature for a positive test, adjusted for all others, with its 95 % confidence interval.

    A step of exposure counts as one code. A feature that never varies has no values.
    """
    found = factors.odds_ratios(factors.patterns(encoded_records(spark, folder))) or [None] * len(FEATURES)
    rows = [(name, *(own or (None,) * 3)) for name, own in zip(FEATURES, found, strict=True)]
    return spark.createDataFrame(rows, "feature string, odds_ratio double, ci_low double, ci_high double")


def feature_choice(spark: SparkSession, folder: str) -> DataFrame:
    """Features in the order of what each adds about the outcome, and whether that is worth keeping."""
    rows = factors.rank_by_information(factors.patterns(encoded_records(spark, folder)), FEATURES)
    return spark.createDataFrame(rows, "feature string, step int, gain double, df long, keep boolean")


def request_explanations(spark: SparkSession, folder: str) -> DataFrame:
    """For every form request the main forest's probability, the mean over all records (``base``), and what each answer adds to it."""
    parts = models.variant_parts(spark, folder, models.MAIN_FOREST)
    table = models.probability_table(spark, models.fit_variant(parts, models.MAIN_FOREST)).collect()
    levels = clean.code_domain(features=FEATURES)
    p, weight = (np.zeros([len(levels[f]) for f in FEATURES]) for _ in range(2))
    at = lambda codes: tuple(sorted(levels[f]).index(c) for f, c in zip(FEATURES, codes))
    for row in table:
        p[at(row[f] for f in FEATURES)] = row.p_positive
    for codes, n, _ in factors.patterns(parts):
        weight[at(codes)] = n
    base, effects = explain.effects(p, weight)
    rows = [(*(row[f] for f in FEATURES), row.p_positive, base, *effects[(slice(None), *at(row[f] for f in FEATURES))].tolist()) for row in table]
    names = [*(f"_{f}" for f in FEATURES), "p_positive", "base", *FEATURES]
    explained = spark.createDataFrame(rows, ", ".join(f"{c} {'int' if c[0] == '_' else 'double'}" for c in names))
    requests = scoring.encode_requests(read_requests(spark, folder)).alias("r")
    same = [F.col(f"r.{f}") == F.col(f"_{f}") for f in FEATURES]
    # One row for each possible pattern of codes, whatever the number of requests.
    return requests.join(F.broadcast(explained.alias("e")), same).select("request_id", "submitted_at", *(f"e.{c}" for c in names[len(FEATURES) :]))
