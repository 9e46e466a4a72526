"""Dealing rows to shards in a reproducible random order.

Rows are numbered from 0, and a Feistel permutation of these numbers gives
each row its place in the shuffled order.  The place says shard and slot, so
both can be computed, and undone, for any row number without a table.
"""

from __future__ import annotations

from math import isqrt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ROUNDS = 6
BUCKETS = 4096


def _halves(total: int) -> tuple[int, int]:
    """Two sizes, each about the root of ``total``, whose product is ``total`` or barely more."""
    root = max(1, isqrt(total - 1) + 1)
    return min(((a, -(-total // a)) for a in range(root, root + min(root, 50_000) + 1)), key=lambda x: x[0] * x[1])


def permuted(number: Column, total: int, seed: int = 0) -> Column:
    """The place from 0 to ``total`` - 1 that a number in the same range goes to.

    The permutation acts on a grid slightly larger than ``total``; a number that
    lands outside walks on along its cycle.  It meets each outside cell once at
    most, which bounds the walk."""
    a, b = _halves(total)

    def once(x: Column) -> Column:
        def turn(pair: Column, k: Column) -> Column:
            left, right = pair["left"], pair["right"]
            return F.when(k % 2 == 0, F.struct(((left + F.pmod(F.xxhash64(right, k, F.lit(seed)), F.lit(a))) % a).alias("left"), right.alias("right"))).otherwise(
                F.struct(left.alias("left"), ((right + F.pmod(F.xxhash64(left, k, F.lit(seed)), F.lit(b))) % b).alias("right")))

        start = F.struct((x % a).cast("long").alias("left"), F.floor(x / a).cast("long").alias("right"))
        return F.aggregate(F.sequence(F.lit(0), F.lit(ROUNDS - 1)), start, turn, lambda pair: pair["right"] * a + pair["left"])

    return F.aggregate(F.sequence(F.lit(0), F.lit(a * b - total)), number.cast("long"),
                       lambda x, k: F.when((k == 0) | (x >= total), once(x)).otherwise(x))


def numbered(rows: DataFrame, *keys: str, name: str = "row_number") -> DataFrame:
    """``rows`` with numbers from 0 without gaps, in an order fixed by ``keys``.

    Rows are numbered within buckets of their keys' hash, each after the rows of
    the buckets before it; no task sees more than its buckets.  Which of several
    rows with equal keys comes first is open."""
    split = rows.withColumn("_bucket", F.pmod(F.xxhash64(*keys), F.lit(BUCKETS)).cast("int"))
    # At most BUCKETS rows, so one task may add them up and all may have them.
    before = split.groupBy("_bucket").agg(F.count("*").alias("_n")).withColumn(
        "_before", F.sum("_n").over(Window.orderBy("_bucket")) - F.col("_n")).drop("_n")
    within = F.row_number().over(Window.partitionBy("_bucket").orderBy(*keys)) - 1
    return split.withColumn("_within", within).join(F.broadcast(before), "_bucket").withColumn(
        name, F.col("_before") + F.col("_within")).drop("_bucket", "_within", "_before")


def sharded(rows: DataFrame, shards: int, *keys: str, seed: int = 0) -> DataFrame:
    """``rows`` with ``shard`` (from 0) and ``slot`` (the place in the shard, from 0 without gaps).

    The shards' row counts are at most one apart.  ``keys`` must tell rows apart
    for the result to be reproducible; rows equal in all keys may change places.
    Null keys are values like others.  Only the columns given are moved: pass
    keys and join, or use ``write_shards``, for wide rows."""
    total = rows.count()
    place = numbered(rows, *keys, name="_number").withColumn("_place", permuted(F.col("_number"), max(1, total), seed))
    return place.withColumn("shard", (F.col("_place") % shards).cast("int")).withColumn(
        "slot", F.floor(F.col("_place") / shards).cast("long")).drop("_number", "_place")


def write_shards(rows: DataFrame, path: str, rows_per_file: int = 100_000) -> None:
    """Write rows that have ``shard`` and ``slot`` as one Parquet folder for each shard, in slot order.

    Files of a shard hold ``rows_per_file`` consecutive slots, so a shard of any size spreads over tasks."""
    part = F.floor(F.col("slot") / rows_per_file)
    rows.repartition("shard", part).sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)
