"""Where jobs put the files they make: a shared folder taken from the session.

Split folders, stream outputs, stream checkpoints and saved models must live
on storage every executor and a restarted driver can see. The session names
that storage in ``spark.checkpoint.dir``; each run takes a fresh, uniquely
named sub-folder of it, so runs never overwrite one another and nothing has
to be deleted first.

A job may also be given a folder of its own. Each run then writes a new version
below it and publishes all its outputs at once, when they are complete; until
then, and after a run that failed, readers see the version before. Earlier
versions stay until their owner removes them.
"""

from __future__ import annotations

import os
import uuid
from datetime import datetime, timezone

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    The setting is required: a folder of one machine would be invisible to the
    executors and to a restarted driver.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("set spark.checkpoint.dir to a folder on shared storage before running this job")
    return root.rstrip("/")


def run_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder path under the shared root for one run of ``purpose``.

    The folder itself is not created; the writers create it.
    """
    name = f"{purpose}-{uuid.uuid4().hex[:12]}"
    return os.path.join(checkpoint_root(spark), "cohortrisk-runs", name)


def locate(spark: SparkSession, path: str):
    """``path`` and its file system, local or remote, as Spark's own objects."""
    file = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return file, file.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system."""
    file, system = locate(spark, path)
    return system.exists(file)


PUBLISHED = ".published"


def new_version(spark: SparkSession, folder: str | None, purpose: str) -> str:
    """Full path of a new version below ``folder``, or of a new run folder for ``purpose`` where none is given."""
    path, system = locate(spark, folder or run_folder(spark, purpose))
    # Names sort by the time the run began.
    name = f"run-{datetime.now(timezone.utc):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"
    return f"{system.makeQualified(path).toString()}/{name}"


def publish(spark: SparkSession, version: str) -> None:
    """Make a complete version the one that :func:`published` finds."""
    mark, system = locate(spark, version + PUBLISHED)
    system.create(mark, False).close()


def published(spark: SparkSession, folder: str) -> str | None:
    """Full path of the newest complete version below ``folder``; None without any."""
    path, system = locate(spark, folder)
    names = [x.getPath().toString() for x in system.listStatus(path)] if system.exists(path) else []
    return max((x.removesuffix(PUBLISHED) for x in names if x.endswith(PUBLISHED)), default=None)


def materialize(df, purpose: str):
    """Write ``df`` as a Parquet table in a new run folder and read it back.

    Later passes read the compact written table instead of recomputing the
    plan, and a lost executor costs a re-read, not a re-run of the lineage.
    """
    spark = df.sparkSession
    path = run_folder(spark, purpose)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
