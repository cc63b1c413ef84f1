"""The main run with everything it makes kept in one place."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortrisk.operators import scoring, summary
from cohortrisk.plans import models, records
from cohortrisk.sources.tables import read_records, read_requests
from cohortrisk.spec import FOREST_ANSWER
from cohortrisk.workspace import new_version, publish


def published_run_job(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Clean, summarise, train and score, and list what was written: ``output``, ``path`` and ``rows`` (null for the model).

    ``output`` is a folder that keeps the results of one run after another. All
    five outputs become visible together, when the run is complete; a run that
    fails leaves those of the run before in place. ``workspace.published`` finds
    the current ones.
    """
    out = new_version(spark, output, "published-run")
    delivered = read_records(spark, folder)
    clean_path, quarantine_path = records.split_outcomes(delivered, out)
    summary_path, model_path, scores_path = (f"{out}/{name}" for name in ("clinical_summary", "model", "request_scores"))
    summary.clinical_summary(spark.read.parquet(clean_path)).coalesce(1).write.parquet(summary_path)
    models.save_model(models.trained_forest(spark, folder, models.MAIN_FOREST), model_path)
    scorer = models.forest_scorer(models.load_model(spark, model_path))
    scoring.score_requests(read_requests(spark, folder), scorer, FOREST_ANSWER).write.parquet(scores_path)
    tables = {"encoded_records": clean_path, "quarantine": quarantine_path, "clinical_summary": summary_path, "request_scores": scores_path}
    listed = [(name, path, spark.read.parquet(path).count()) for name, path in tables.items()] + [("model", model_path, None)]
    publish(spark, out)
    return spark.createDataFrame(listed, "output string, path string, rows long")
