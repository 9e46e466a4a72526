"""Cutting a plan's lineage where a later step must not compute it again."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ..session import checkpoint_dir


def written(rows: DataFrame) -> DataFrame:
    """``rows``, written to the session's shared checkpoint folder and read from it.

    The files outlive a lost executor.  Spark removes them once nothing refers
    to them if ``spark.cleaner.referenceTracking.cleanCheckpoints`` is on."""
    context = rows.sparkSession.sparkContext
    if not context.getCheckpointDir():
        context.setCheckpointDir(checkpoint_dir(rows.sparkSession))
    return rows.checkpoint()
