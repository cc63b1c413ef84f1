"""Run one query or job on a table folder.

    python -m cohortrisk records.clinical_summary hdfs:///data/covid --output hdfs:///out/summary
    python -m cohortrisk jobs.spark_forest_job /data/covid

The session takes its settings (master, memory, spark.checkpoint.dir) from
spark-defaults.conf or PYSPARK_SUBMIT_ARGS, as any PySpark program does.

NAME is ``module.function`` inside ``cohortrisk.plans`` (for example
``records.counts_by_exposure``, ``models.forest_request_scores``,
``streams.score_stream``). The result is written as Parquet to ``--output``
(which must not exist yet) or shown on the console.
"""

from __future__ import annotations

import argparse
import importlib

from pyspark.sql import SparkSession


def resolve(name: str):
    """The query function ``cohortrisk.plans.<module>.<function>`` named by ``name``."""
    module, _, function = name.rpartition(".")
    if not module:
        raise SystemExit(f"give the query as module.function, not {name!r}")
    try:
        return getattr(importlib.import_module(f"cohortrisk.plans.{module}"), function)
    except (ImportError, AttributeError) as exc:
        raise SystemExit(f"no query {name!r} in cohortrisk.plans") from exc


def main(argv: list[str] | None = None) -> None:
    """Parse the command line, run the query and write or show its result."""
    parser = argparse.ArgumentParser(prog="cohortrisk", description="Run one cohortrisk query on a table folder.")
    parser.add_argument("name", help="module.function inside cohortrisk.plans")
    parser.add_argument("folder", help="folder holding test_records.parquet, symptom_requests.parquet, ...")
    parser.add_argument("--output", help="write the result here as Parquet (the path must not exist)")
    parser.add_argument("--show", type=int, default=20, help="rows to show when no output is given")
    args = parser.parse_args(argv)
    query = resolve(args.name)
    spark = SparkSession.builder.appName(f"cohortrisk {args.name}").getOrCreate()
    result = query(spark, args.folder)
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
