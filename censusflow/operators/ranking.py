"""Top-k per group and global extremes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from censusflow.session import staging_dir


def top_k_per_group(df: DataFrame, group: Sequence[str], order_col: str, k: int,
                    tie_breaker: Sequence[str] = ()) -> DataFrame:
    """The ``k`` rows with the largest ``order_col`` in each group.

    Ties are broken by ``tie_breaker`` ascending.  The row number is
    compared with a literal, which lets Spark keep only k rows per group in
    each map task before shuffling, so a very large group costs no more
    than k rows per task.
    """
    w = Window.partitionBy(*group).orderBy(F.col(order_col).desc(), *[F.col(c).asc() for c in tie_breaker])
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= k).drop("_rn")


def extremes(df: DataFrame, order_col: str, k: int, highest: bool, tie_breaker: Sequence[str] = ()) -> DataFrame:
    """The ``k`` rows with the highest (NULLs last) or lowest (NULLs first)
    ``order_col``, ties broken by ``tie_breaker``; in rank order.

    Written as sort + limit, which Spark runs as a per-task top-k followed
    by a merge of k rows per task.
    """
    key = F.col(order_col).desc_nulls_last() if highest else F.col(order_col).asc_nulls_first()
    return df.orderBy(key, *[F.col(c).asc() for c in tie_breaker]).limit(k)


def sorted_small(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sort a small result (one row per country, or k per country) inside a
    single partition.

    A global sort range-partitions its input and first samples it with an
    extra job; a result bounded by the number of countries is cheaper to
    move into one partition and sort there.  The move is a shuffle of the
    finished rows (not a coalesce), so the stage computing them keeps all
    its tasks.
    """
    return df.repartition(1).sortWithinPartitions(*keys)


def _in_ranges(df: DataFrame, order: Sequence[Column]) -> DataFrame:
    """``df`` sorted by ranges, one range to a task, and written under the checkpoint
    folder: ``row``, its ``range`` and its place ``at`` in the whole order, with gaps."""
    path = staging_dir(df.sparkSession, "ordered")
    ranges = df.repartitionByRange(*order).sortWithinPartitions(*order)
    ranges.select(F.struct("*").alias("row"), F.monotonically_increasing_id().alias("at")).write.parquet(path)
    # The id's upper bits name the task, the lower 33 count its rows.
    return df.sparkSession.read.parquet(path).withColumn("range", F.shiftright("at", 33))


def _with_ranges_before(ranges: DataFrame, size: Column) -> DataFrame:
    """Adds ``before``, the summed size of all earlier ranges; one number for each range is broadcast."""
    sizes = ranges.groupBy("range").agg(size.alias("n"))
    before = sizes.select("range", (F.sum("n").over(Window.orderBy("range")) - F.col("n")).alias("before"))
    return ranges.join(F.broadcast(before), "range")


def numbered_in_order(df: DataFrame, *order: Column, name: str = "place") -> DataFrame:
    """``df`` with the place of each row, from 1 without gaps, in a global order.

    No task sees more than a range of rows.  ``order`` should leave few ties: rows
    equal in all of it share a range, in no fixed order.  A column that has the
    name already is replaced.
    """
    within = F.col("at").bitwiseAND(F.lit((1 << 33) - 1))
    placed = _with_ranges_before(_in_ranges(df.drop(name), order), F.count("*"))
    return placed.select("row.*", (F.col("before") + within + 1).alias(name))


def summed_before(df: DataFrame, amount: str, *order: Column, name: str = "before") -> DataFrame:
    """``df`` with the sum of ``amount`` over all rows before each one in a global order.

    Ranges are as in ``numbered_in_order``; ``amount`` is a column without nulls."""
    rows = _with_ranges_before(_in_ranges(df.drop(name), order), F.sum(f"row.{amount}"))
    own = F.col("row")[amount]
    running = F.sum(own).over(Window.partitionBy("range").orderBy("at")) - own
    return rows.select("row.*", (F.col("before") + running).alias(name))
