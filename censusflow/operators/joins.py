"""Joins against small per-file or per-key tables.

A broadcast is only used after the small side has been measured: one
aggregate over it counts its rows and adds up their serialized size, and
that measurement is the size proof.  Beyond either bound the join falls
back to a shuffle join, where adaptive execution splits skewed partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from censusflow.session import staging_dir

# Bounds for shipping a table to every executor: rows, and bytes of the
# rows serialized as JSON (a generous stand-in for their in-memory size).
DEFAULT_MAX_BROADCAST_ROWS = 200_000
DEFAULT_MAX_BROADCAST_BYTES = 64 * 1024 * 1024


def measure(df: DataFrame) -> tuple[int, int]:
    """(rows, bytes) of ``df``, bytes being the UTF-8 length of each row as JSON."""
    row = df.agg(
        F.count(F.lit(1)).alias("rows"),
        F.coalesce(F.sum(F.octet_length(F.to_json(F.struct(*df.columns)))), F.lit(0)).alias("bytes"),
    ).first()
    return int(row["rows"]), int(row["bytes"])


def broadcast_if_small(small: DataFrame, max_rows: int = DEFAULT_MAX_BROADCAST_ROWS,
                       max_bytes: int = DEFAULT_MAX_BROADCAST_BYTES) -> DataFrame:
    """Mark ``small`` for broadcast if it has at most ``max_rows`` rows and
    ``max_bytes`` bytes; otherwise return it for a shuffle join.

    ``small`` is first written under the checkpoint folder, so the measurement
    and the later join read the same computed rows instead of evaluating its
    plan twice.  Nothing is cached in the session, so a later call sees new data.
    """
    path = staging_dir(small.sparkSession, "small")
    small.write.parquet(path)
    small = small.sparkSession.read.schema(small.schema).parquet(path)
    rows, size = measure(small)
    if rows <= max_rows and size <= max_bytes:
        return F.broadcast(small)
    return small
