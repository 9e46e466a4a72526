"""Where jobs stage intermediate tables.

Staged tables go under the shared folder the cluster names in
``spark.checkpoint.dir``, never a machine-local temporary folder: any
executor must be able to read them back after another one is lost.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder; raises if none is configured."""
    found = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not found:
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    return found.rstrip("/")


def staging_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder path under the checkpoint folder (not created)."""
    return f"{checkpoint_dir(spark)}/censusflow-{name}-{uuid.uuid4().hex}"


def report_dir(spark: SparkSession, name: str) -> str:
    """The folder under the checkpoint folder where every run of a report publishes it."""
    return f"{checkpoint_dir(spark)}/censusflow-reports/{name}"
