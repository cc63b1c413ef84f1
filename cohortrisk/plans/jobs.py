"""The end-to-end pipelines, each as one job returning its headline row.

A job reads the extract with its declared schema, cleans and encodes it,
writes its report tables to a new version below ``output`` (by default below a new
folder under the session's shared checkpoint folder), fits its model, saves the
fitted pipeline there for request scoring, publishes the version and returns a
small result DataFrame. ``workspace.published`` finds the newest version.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortrisk.operators import correlation, forest, summary
from cohortrisk.plans import models
from cohortrisk.spec import FEATURES, LABEL
from cohortrisk.workspace import new_version, publish


def _hit() -> F.Column:
    return F.when(F.col("prediction") == F.col(LABEL), 1.0).otherwise(0.0)


def write_report(df: DataFrame, path: str) -> None:
    """Write one report table (small by construction) as a single Parquet file."""
    df.coalesce(1).write.parquet(path)


def _holdout_summary(scored: DataFrame) -> DataFrame:
    """rows_definite, train_rows, test_rows and test_accuracy from one aggregate."""
    is_test = F.col("split") == "test"
    return scored.agg(
        F.count(F.lit(1)).alias("rows_definite"),
        F.sum(F.when(F.col("split") == "train", 1).otherwise(0)).cast("long").alias("train_rows"),
        F.sum(F.when(is_test, 1).otherwise(0)).cast("long").alias("test_rows"),
        F.avg(F.when(is_test, _hit())).alias("test_accuracy"),
    )


def _forest_job(spark: SparkSession, folder: str, variant: models.ForestVariant, sections: tuple[str, ...], output: str | None, preview_rows: int = 0) -> DataFrame:
    out = new_version(spark, output, f"{variant.name}-forest-job")
    parts = models.variant_parts(spark, folder, variant)
    if preview_rows:
        write_report(parts.drop("_row_file", "_row_index", "split").limit(preview_rows), f"{out}/preview")
    report = summary.clinical_summary(parts).where(F.col("section").isin(*sections))
    # The report and the fit are independent jobs; the scheduler runs them side by side.
    with ThreadPoolExecutor(2) as pool:
        written = pool.submit(write_report, report, f"{out}/summary")
        model = models.fit_variant(parts, variant)
        written.result()
    models.save_model(model, f"{out}/model")
    scored = models.score_model(model, parts)
    result = _holdout_summary(scored)
    write_report(result, f"{out}/result")
    publish(spark, out)
    return spark.read.parquet(f"{out}/result")


def spark_forest_job(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Main run: five summaries, random 80/20 split, 100 trees of depth 10, test accuracy."""
    return _forest_job(spark, folder, models.MAIN_FOREST, ("total", "outcome", "prevalence", "age", "contact"), output)


def notebook_forest_job(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Notebook run: a five-row preview, four summaries, a depth-5 forest, test accuracy."""
    return _forest_job(spark, folder, models.SHALLOW_FOREST, ("total", "outcome", "prevalence", "age"), output, preview_rows=5)


BALANCED_SCHEMA = T.StructType(
    [
        T.StructField("split", T.StringType()),
        T.StructField("rows", T.LongType()),
        T.StructField("accuracy", T.DoubleType()),
        T.StructField("positive_recall", T.DoubleType()),
    ]
)


def balanced_forest_job(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Table-library run: 60/20/20 split, train-only correlation ranking, balanced forest.

    Returns validation and test rows, accuracy and positive recall.
    """
    out = new_version(spark, output, "balanced-forest-job")
    parts = models.variant_parts(spark, folder, models.BALANCED_FOREST)
    train = parts.where(F.col("split") == "train")
    with ThreadPoolExecutor(2) as pool:
        ranking = pool.submit(write_report, correlation.label_corr_ranking(train, LABEL, FEATURES, codes=True), f"{out}/train_corr_ranking")
        weights = pool.submit(write_report, forest.class_weights(train), f"{out}/class_weights")
        model = models.fit_variant(parts, models.BALANCED_FOREST)
        ranking.result()
        weights.result()
    models.save_model(model, f"{out}/model")
    scored = models.score_model(model, parts).where(F.col("split").isin("validation", "test"))
    result = scored.groupBy("split").agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg(_hit()).alias("accuracy"),
        F.avg(F.when(F.col(LABEL) == 1, F.col("prediction").cast("double"))).alias("positive_recall"),
    )
    write_report(result, f"{out}/result")
    publish(spark, out)
    return spark.read.schema(BALANCED_SCHEMA).parquet(f"{out}/result")

