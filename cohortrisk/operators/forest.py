"""Random forests on encoded records, with MLlib.

Training is MLlib's distributed tree induction: executors aggregate split
statistics over binned rows, the driver only grows the (small) trees. The
input rows are used as they are, repeats included: simply collapsing
identical rows into weights would change the bootstrap, since MLlib scales a
row's Poisson draw by its weight. :func:`fit_counted_forest` takes counted rows
and draws the bootstrap itself.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from typing import Sequence

import numpy as np
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortrisk.spec import FEATURES, LABEL


def class_weights(train: DataFrame, label: str = LABEL) -> DataFrame:
    """Balanced class weights: label, rows, weight = N / (classes * rows).

    ``classes`` counts the labels present. The result has one row per label.
    """
    counts = train.groupBy(label).agg(F.count(F.lit(1)).alias("rows"))
    everything = Window.partitionBy()
    total = F.sum("rows").over(everything)
    k = F.count(F.lit(1)).over(everything)
    return counts.withColumn("weight", (total / (k * F.col("rows"))).cast("double"))


def with_class_weights(train: DataFrame, label: str = LABEL, out: str = "weight") -> DataFrame:
    """Attach each row's balanced class weight; the label is 0 or 1, so the weights are two constants."""
    weights = {r[label]: r["weight"] for r in class_weights(train, label).where(F.col(label).isin(0, 1)).collect()}
    return train.withColumn(out, F.when(F.col(label) == 1, F.lit(weights.get(1))).otherwise(F.lit(weights.get(0))))


def forest_pipeline(
    features: Sequence[str] = FEATURES,
    *,
    label: str = LABEL,
    num_trees: int = 100,
    max_depth: int = 5,
    seed: int = 42,
    weight_col: str | None = None,
) -> Pipeline:
    """Assembler plus forest, fitted as one ``Pipeline``.

    ``max_depth`` 5 is MLlib's default; MLlib rejects depths above 30, which
    loses nothing here since eight coded features allow at most nine splits
    on a path. Node ids are cached with the rows (and checkpointed to the
    session's checkpoint folder every ten levels), so deep trees are not
    re-traversed for every row on every level.
    """
    assembler = VectorAssembler(inputCols=list(features), outputCol="_features", handleInvalid="error")
    params = dict(
        labelCol=label,
        featuresCol="_features",
        numTrees=num_trees,
        maxDepth=max_depth,
        seed=seed,
        probabilityCol="_probability",
        rawPredictionCol="_raw",
        predictionCol="_prediction",
        cacheNodeIds=True,
        maxMemoryInMB=512,
    )
    if weight_col:
        params["weightCol"] = weight_col
    return Pipeline(stages=[assembler, RandomForestClassifier(**params)])


def fit_forest(train: DataFrame, features: Sequence[str] = FEATURES, **kwargs) -> PipelineModel:
    """Fit :func:`forest_pipeline` on the training rows."""
    label = kwargs.get("label", LABEL)
    cols = list(features) + [label] + ([kwargs["weight_col"]] if kwargs.get("weight_col") else [])
    return forest_pipeline(features, **kwargs).fit(train.select(*cols))


#: Trees of a counted forest fitted at the same time; each is a chain of very short jobs.
TREES_AT_ONCE = 8


def fit_counted_forest(
    counts: DataFrame,
    features: Sequence[str] = FEATURES,
    *,
    label: str = LABEL,
    num_trees: int = 100,
    max_depth: int = 5,
    seed: int = 42,
    weight_col: str | None = None,
) -> PipelineModel:
    """Fit a forest on rows counted by feature codes and label (``rows``), in a time that does not depend on their number.

    A bootstrap takes each row Poisson(1) times, and so n equal rows
    Poisson(n) times in all. That number is drawn for each tree and pattern and
    is the pattern's weight in the tree. Every row counts, and trees differ as
    much as if they had been fitted on the single rows. ``counts`` has one row
    per pattern of codes, so it is small.
    """
    columns = [*features, label]
    patterns = counts.select(*columns, "rows", *([weight_col] if weight_col else [])).orderBy(*columns).collect()
    draws = np.random.default_rng(seed).poisson([r["rows"] for r in patterns], (num_trees, len(patterns)))
    weights = draws * np.array([r[weight_col] if weight_col else 1.0 for r in patterns])
    trees = [f"_tree_{i}" for i in range(num_trees)]
    schema = ", ".join([f"`{c}` int" for c in columns] + [f"_weight{t} double" for t in trees])
    rows = [(*(int(r[c]) for c in columns), *w) for r, w in zip(patterns, weights.T.tolist())]
    assembler = VectorAssembler(inputCols=list(features), outputCol="_features", handleInvalid="error")
    drawn = assembler.transform(counts.sparkSession.createDataFrame(rows, schema).coalesce(1)).persist()

    def fit(nth: int):
        tree = RandomForestClassifier(
            labelCol=label,
            featuresCol="_features",
            weightCol=f"_weight{trees[nth]}",
            numTrees=1,
            bootstrap=False,
            featureSubsetStrategy="sqrt",  # what a forest of several trees does by default
            maxDepth=max_depth,
            seed=seed + nth,
            probabilityCol=trees[nth],
            rawPredictionCol="",
            predictionCol="",
        )
        return tree.fit(drawn)

    try:
        with ThreadPoolExecutor(TREES_AT_ONCE) as pool:
            fitted = list(pool.map(fit, range(num_trees)))
    finally:
        drawn.unpersist()
    return PipelineModel([assembler, *fitted, VectorAssembler(inputCols=trees, outputCol="_probability")])


def score_forest(model: PipelineModel, df: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Add p_positive (class-1 probability) and prediction (1 iff p_positive > threshold).

    The prediction is derived from the probability, so a tie of class
    probabilities predicts 0, as MLlib's argmax does. A counted forest gives
    one pair of class probabilities per tree; their mean is the forest's.
    """
    scored = model.transform(df)
    trees = [c for c in scored.columns if c.startswith("_tree_")]
    p = vector_to_array(F.col("_probability"))
    p = F.aggregate(F.filter(p, lambda _, i: i % 2 == 1), F.lit(0.0), lambda a, b: a + b) / len(trees) if trees else p.getItem(1)
    return (
        scored.withColumn("p_positive", p.cast("double"))
        .withColumn("prediction", (F.col("p_positive") > F.lit(threshold)).cast("int"))
        .drop("_features", "_probability", "_raw", "_prediction", *trees)
    )


def tabulate_forest(spark: SparkSession, model: PipelineModel, features: Sequence[str], domain) -> DataFrame:
    """P(positive) of a fitted forest for every pattern of the code domain.

    The domain is the product of each feature's possible codes (384 patterns
    for the record features), so the table is small whatever the data size;
    the forest runs over it once.
    """
    import itertools

    from pyspark.sql import types as T

    patterns = list(itertools.product(*[list(domain[f]) for f in features]))
    schema = T.StructType([T.StructField(f, T.IntegerType()) for f in features])
    grid = spark.createDataFrame(patterns, schema)
    scored = score_forest(model, grid).select(*features, "p_positive")
    rows = scored.collect()
    return spark.createDataFrame([tuple(r) for r in rows], scored.schema)


def score_by_table(table: DataFrame, features: Sequence[str], df: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Add p_positive (looked up from ``table``) and prediction (1 iff p_positive > threshold).

    The table has one row per pattern of the code domain (its size is fixed
    by the code ranges, not by the data), so the join never shuffles the rows.
    """
    keys = list(features)
    table = table.select(*[F.col(f).alias(f"_k_{f}") for f in keys], F.col("p_positive").alias("_p"))
    cond = [F.col(f).cast("int") == F.col(f"_k_{f}") for f in keys]
    joined = df.join(F.broadcast(table), on=cond, how="left")
    return (
        joined.withColumn("p_positive", F.col("_p"))
        .withColumn("prediction", (F.col("p_positive") > F.lit(threshold)).cast("int"))
        .drop("_p", *[f"_k_{f}" for f in keys])
    )
