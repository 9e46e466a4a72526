"""Reports written as CSV folders."""

from __future__ import annotations

import time
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession


def write_csv(df: DataFrame, path: str, order_by: Sequence[str] = (), single_file: bool = False,
              mode: str = "errorifexists") -> None:
    """Write ``df`` as CSV with a header under ``path``.

    Fields with commas or quotes are quoted and quotes doubled (RFC 4180);
    NULL is an empty field.  Spaces around a text are kept.  Rows are sorted by ``order_by`` across the part
    files.  With ``single_file`` they are instead gathered into one
    partition and sorted there, giving one part file: meant for reports,
    which hold a row or a few per country.  Pass ``mode="overwrite"`` to
    replace an earlier run's output.
    """
    out = df
    if single_file:
        out = out.repartition(1)
        if order_by:
            out = out.sortWithinPartitions(*order_by)
    elif order_by:
        out = out.orderBy(*order_by)
    (out.write.mode(mode).option("header", True).option("escape", '"').option("quoteAll", False)
        .option("emptyValue", '""').option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path))


_EDITION = "edition="


def publish_csv(df: DataFrame, folder: str, order_by: Sequence[str] = ()) -> None:
    """Write ``df`` as the new edition of the report in ``folder``, one CSV file.

    It replaces the edition before for everyone who reads the report with
    ``read_published_csv``.  Earlier editions stay on disk, so a reader that has
    begun with one can finish, and so does the report if a run fails half-way."""
    write_csv(df, f"{folder.rstrip('/')}/{_EDITION}{time.time_ns():020d}", order_by, single_file=True)


def read_published_csv(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    """The newest complete edition of the report in ``folder``."""
    root = spark._jvm.org.apache.hadoop.fs.Path(folder)
    files = root.getFileSystem(spark._jsc.hadoopConfiguration())
    done = [found.getPath().getParent().toString() for found in files.globStatus(spark._jvm.org.apache.hadoop.fs.Path(root, f"{_EDITION}*/_SUCCESS"))]
    return spark.read.schema(schema).option("header", True).option("escape", '"').csv(max(done))
