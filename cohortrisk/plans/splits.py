"""Split queries over the encoded definite records.

Splits hash the physical row key attached at scan time, so they are
repeatable for a seed and independent of how the job is partitioned.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortrisk.operators import correlation, forest, metrics, split
from cohortrisk.plans.records import encoded_records
from cohortrisk.sources.tables import ROW_KEY
from cohortrisk.spec import FEATURES, LABEL, STAND_IN_SCORER

SPLIT_COLUMNS = ("record_id", "received_at", "label", "split")


def keyed_records(spark: SparkSession, folder: str) -> DataFrame:
    """Encoded definite records with the physical row key the splits hash."""
    return encoded_records(spark, folder, row_key=True)


def random_parts(df: DataFrame, seed: int = 42) -> DataFrame:
    """Seeded Bernoulli 80/20 split ('train' / 'test') of keyed rows."""
    return split.random_split(df, ROW_KEY, seed=seed)


def stratified_parts(df: DataFrame, seed: int = 42) -> DataFrame:
    """Stratified 80/20 holdout with exact per-label sizes."""
    return split.stratified_holdout(df, ROW_KEY, 0.2, seed=seed, names=("test", "train"))


def three_way_parts(df: DataFrame, seed: int = 42) -> DataFrame:
    """Stratified 60/20/20 split: 'train', 'validation', 'test'."""
    return split.three_way_split(df, ROW_KEY, 0.2, 0.25, seed=seed)


def nested_parts(df: DataFrame, seed: int = 42) -> DataFrame:
    """64/16/20 split: stratified 20 % test, then an unstratified 20 % validation cut."""
    return split.nested_split(df, ROW_KEY, 0.2, 0.2, seed=seed)


def split_random(spark: SparkSession, folder: str, seed: int = 42) -> DataFrame:
    """record_id, received_at, label and split of the seeded random 80/20 split."""
    return random_parts(keyed_records(spark, folder), seed).select(*SPLIT_COLUMNS)


def split_stratified(spark: SparkSession, folder: str, seed: int = 42) -> DataFrame:
    """record_id, received_at, label and split of the stratified 80/20 holdout."""
    return stratified_parts(keyed_records(spark, folder), seed).select(*SPLIT_COLUMNS)


def split_three_way(spark: SparkSession, folder: str, seed: int = 42) -> DataFrame:
    """record_id, received_at, label and split of the stratified 60/20/20 split."""
    return three_way_parts(keyed_records(spark, folder), seed).select(*SPLIT_COLUMNS)


def split_nested(spark: SparkSession, folder: str, seed: int = 42) -> DataFrame:
    """record_id, received_at, label and split of the 64/16/20 split."""
    return nested_parts(keyed_records(spark, folder), seed).select(*SPLIT_COLUMNS)


SIZES_SCHEMA = T.StructType(
    [
        T.StructField("scheme", T.StringType()),
        T.StructField("split", T.StringType()),
        T.StructField("label", T.IntegerType()),
        T.StructField("rows", T.LongType()),
    ]
)


def split_sizes(spark: SparkSession, folder: str) -> DataFrame:
    """Exact sizes of the three holdout schemes by split and label.

    Only the per-label counts (one aggregate) reach the driver; the sizes
    follow from exact quota arithmetic on them.
    """
    counts = split.stratum_counts(encoded_records(spark, folder), F.col(LABEL))
    labels = sorted(set(counts) | {0, 1})
    counts = {k: counts.get(k, 0) for k in labels}
    rows = []
    test = split.holdout_quota(counts, 0.2)
    for k in labels:
        rows.append(("80_20", "test", k, test[k]))
        rows.append(("80_20", "train", k, counts[k] - test[k]))
    q_test, q_val, train = split.three_way_sizes(counts, 0.2, 0.25)
    for k in labels:
        rows += [("60_20_20", "test", k, q_test[k]), ("60_20_20", "validation", k, q_val[k]), ("60_20_20", "train", k, train[k])]
    n_test, n_val, n_train = split.nested_sizes(counts, 0.2, 0.2)
    for k in labels:
        rows.append(("64_16_20", "test", k, n_test[k]))
    rows += [("64_16_20", "validation", None, n_val), ("64_16_20", "train", None, n_train)]
    return spark.createDataFrame(rows, SIZES_SCHEMA)


def class_weights(spark: SparkSession, folder: str) -> DataFrame:
    """Balanced class weights from the train part of the 60/20/20 split.

    The weights depend on how many train rows each label has, and those sizes
    follow from the label counts, so no row is assigned to a part.
    """
    *_, train = split.three_way_sizes(split.stratum_counts(encoded_records(spark, folder), F.col(LABEL)))
    present = {k: n for k, n in train.items() if n}
    total = sum(present.values())
    rows = [(k, n, total / (len(present) * n)) for k, n in present.items()]
    return spark.createDataFrame(rows, "label int, rows long, weight double")


def train_corr_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Label correlations on the 60/20/20 train rows only, ranked by signed value."""
    train = three_way_parts(keyed_records(spark, folder)).where(F.col("split") == "train")
    corr = correlation.corr_with(train, LABEL, FEATURES, rows_as="train_rows", codes=True)
    return correlation.rank_correlations(corr).select("feature", "corr", "rank", "train_rows")


def accuracy_by_split(spark: SparkSession, folder: str) -> DataFrame:
    """Stand-in scorer accuracy per part of the 60/20/20 split."""
    scored = metrics.score_linear(three_way_parts(keyed_records(spark, folder)), STAND_IN_SCORER)
    return metrics.accuracy_by(scored, "split")

