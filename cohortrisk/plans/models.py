"""Trained-model queries: forests fitted on the record splits, and their scores.

Every query fits on the tables as they are when it runs. To score several
inputs with one model, fit it with :func:`trained_forest` and pass it on.
"""

from __future__ import annotations

import threading
import weakref
from dataclasses import dataclass
from typing import Callable

from pyspark import StorageLevel
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortrisk.operators import clean, forest, scoring
from cohortrisk.operators.split import training_sample
from cohortrisk.plans.splits import keyed_records, random_parts, three_way_parts
from cohortrisk.sources.tables import ROW_KEY, read_requests
from cohortrisk.spec import BALANCED_FOREST_ANSWER, FEATURES, FOREST_ANSWER, SHORT_ANSWER, AnswerText
from cohortrisk.workspace import materialize

SCORE_COLUMNS = ("record_id", "received_at", "label", "split", "prediction", "p_positive")


@dataclass(frozen=True)
class ForestVariant:
    """One forest preset: its split, depth and whether rows are class-balanced.

    With ``counted_above``, more training rows than that are counted by their
    codes and all of them are used, see :func:`forest.fit_counted_forest`.
    """

    name: str
    split: Callable[[DataFrame], DataFrame]
    max_depth: int
    balanced: bool = False
    num_trees: int = 100
    seed: int = 42
    counted_above: int | None = None


# The three forest presets: the main script (depth 10), the notebook (MLlib's
# default depth 5), and the class-balanced table-library variant (unlimited
# depth, capped at MLlib's maximum of 30).
MAIN_FOREST = ForestVariant("main", random_parts, max_depth=10)
SHALLOW_FOREST = ForestVariant("shallow", random_parts, max_depth=5)
BALANCED_FOREST = ForestVariant("balanced", three_way_parts, max_depth=30, balanced=True)

# A forest that does not count its rows is fitted on at most about this many of
# them, drawn by a hash of the row key, in a fixed number of sorted shards. The same table gives the
# same forest on any cluster. Scores and metrics use every row.
MAX_ROWS = 2_000_000
SHARDS = 8


def fit_variant(parts: DataFrame, variant: ForestVariant, max_rows: int = MAX_ROWS) -> PipelineModel:
    """Fit the variant's forest on the rows of ``parts`` whose split is 'train'.

    Rows that are not counted are at most about ``max_rows``.
    """
    train = parts.where(F.col("split") == "train")
    weight_col = None
    if variant.balanced:
        train = forest.with_class_weights(train, out="weight")
        weight_col = "weight"
    columns = [*FEATURES, "label", *([weight_col] if weight_col else [])]
    shape = dict(num_trees=variant.num_trees, max_depth=variant.max_depth, seed=variant.seed, weight_col=weight_col)
    if variant.counted_above is not None:
        counts = train.groupBy(*columns).agg(F.count(F.lit(1)).alias("rows")).persist()
        try:
            if (counts.agg(F.sum("rows")).first()[0] or 0) > variant.counted_above:
                return forest.fit_counted_forest(counts, FEATURES, **shape)
        finally:
            counts.unpersist()
    train = training_sample(train.select(*ROW_KEY, *columns), max_rows, SHARDS, ROW_KEY).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return forest.fit_forest(train, FEATURES, **shape)
    finally:
        train.unpersist()


# Probability tables live as long as their model does (keyed weakly by the model).
_tables: weakref.WeakKeyDictionary = weakref.WeakKeyDictionary()
_lock = threading.Lock()


def probability_table(spark: SparkSession, model: PipelineModel) -> DataFrame:
    """The forest's P(positive) for every pattern of the code domain, computed once per model."""
    with _lock:
        table = _tables.get(model)
    if table is None:
        table = forest.tabulate_forest(spark, model, FEATURES, clean.code_domain(features=FEATURES))
        with _lock:
            _tables[model] = table
    return table


def score_model(model: PipelineModel, df: DataFrame) -> DataFrame:
    """Add p_positive and prediction (1 iff p_positive > 0.5) with a fitted forest.

    Rows carry encoded codes, so their pattern is one of the code domain's:
    scoring is a broadcast lookup in the model's probability table, which
    gives exactly what running the trees on every row would, without the
    per-row tree walks.
    """
    return forest.score_by_table(probability_table(df.sparkSession, model), FEATURES, df)


def save_model(model: PipelineModel, path: str) -> None:
    """Keep a fitted forest, with its feature order, in a new folder for later request scoring."""
    model.write().save(path)


def load_model(spark: SparkSession, path: str) -> PipelineModel:
    """Read a forest written by :func:`save_model`."""
    return PipelineModel.load(path)


def variant_parts(spark: SparkSession, folder: str, variant: ForestVariant) -> DataFrame:
    """The encoded records as they are now, with the variant's split, written as a compact table.

    Training and scoring read the split several times; reading the written
    integer table is far cheaper than re-running the split over the raw
    extract each time.
    """
    return materialize(variant.split(keyed_records(spark, folder)), f"{variant.split.__name__}-parts")


def trained_forest(spark: SparkSession, folder: str, variant: ForestVariant) -> PipelineModel:
    """The variant's forest, fitted on this folder's records as they are now."""
    return fit_variant(variant_parts(spark, folder, variant), variant)


def forest_record_scores(spark: SparkSession, folder: str, variant: ForestVariant) -> DataFrame:
    """Every definite record with its split, prediction and p_positive."""
    parts = variant_parts(spark, folder, variant)
    return score_model(fit_variant(parts, variant), parts).select(*SCORE_COLUMNS)


def forest_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Scores of the main forest (100 trees, depth 10, random 80 % train)."""
    return forest_record_scores(spark, folder, MAIN_FOREST)


def shallow_forest_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Scores of the notebook forest (100 trees, depth 5, random 80 % train)."""
    return forest_record_scores(spark, folder, SHALLOW_FOREST)


def balanced_forest_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Scores of the class-balanced forest trained on the 60 % train part."""
    return forest_record_scores(spark, folder, BALANCED_FOREST)


def forest_scorer(model: PipelineModel) -> Callable[[DataFrame], DataFrame]:
    """A scorer for encoded rows (batch or streaming) backed by a fitted forest."""
    return lambda df: score_model(model, df)


def _request_scores(spark: SparkSession, folder: str, variant: ForestVariant, text: AnswerText) -> DataFrame:
    model = trained_forest(spark, folder, variant)
    return scoring.score_requests(read_requests(spark, folder), forest_scorer(model), text)


def forest_request_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Symptom-form requests scored by the main forest, phrased as its form does."""
    return _request_scores(spark, folder, MAIN_FOREST, FOREST_ANSWER)


def shallow_forest_request_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Requests scored by the notebook forest with its short answer."""
    return _request_scores(spark, folder, SHALLOW_FOREST, SHORT_ANSWER)


def balanced_forest_request_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Requests scored by the class-balanced forest with its answer text."""
    return _request_scores(spark, folder, BALANCED_FOREST, BALANCED_FOREST_ANSWER)
