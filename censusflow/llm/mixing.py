"""Mixing sources to target weights by repeating and leaving out documents.

Each document appears as often as a Poisson variable says whose mean is its
source's repetition rate.  The variable is the inverse of the Poisson
distribution at a number hashed from the document, so every run, and every
retry of a lost task, draws the same copies.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .lineage import written

_PART = 32.0  # larger means are drawn as sums of parts, whose exp(-mean) is far from underflow
BROADCAST_SOURCES = 100_000


def poisson(mean: Column, *keys: Column, seed: int = 0) -> Column:
    """A Poisson variable with this mean, fixed by ``keys`` and ``seed``; 0 if the mean is null or not above 0."""
    parts = F.greatest(F.lit(1), F.ceil(mean / _PART)).cast("int")
    share = mean / parts
    # Beyond this many steps a part has a probability under 1e-17.
    steps = F.ceil(share + 10 * F.sqrt(share) + 20).cast("int")

    def drawn(part: Column) -> Column:
        u = F.shiftrightunsigned(F.xxhash64(*keys, part, F.lit(seed)), 11) / F.lit(float(2**53))

        def step(so_far: Column, k: Column) -> Column:
            term = so_far["term"] * share / k
            return F.struct(term.alias("term"), (so_far["below"] + term).alias("below"),
                            F.when(u >= so_far["below"], k).otherwise(so_far["n"]).alias("n"))

        start = F.struct(F.exp(-share).alias("term"), F.exp(-share).alias("below"), F.lit(0).alias("n"))
        return F.aggregate(F.sequence(F.lit(1), steps), start, step, lambda end: end["n"])

    return F.when(mean > 0, F.aggregate(F.sequence(F.lit(1), parts), F.lit(0), lambda total, part: total + drawn(part))).otherwise(0)


def tempered_weights(documents: DataFrame, power: float, *, source: str = "source", text: str = "text") -> DataFrame:
    """``(source, weight)``: each source's size in characters to a power.

    1 keeps the natural shares, 0 makes all sources equal; values between
    lift small sources."""
    size = F.sum(F.coalesce(F.length(text), F.lit(0)) + 1)
    return documents.groupBy(F.col(source).alias("source")).agg(F.pow(size.cast("double"), F.lit(power)).alias("weight"))


def repetition_rates(documents: DataFrame, weights: DataFrame, *, source: str = "source", text: str = "text", epochs: float = 1.0) -> DataFrame:
    """``(source, rate)``: how often a document must appear on average so that the
    sources' shares of characters are as their weights, in a mix ``epochs``
    times as large as ``documents``.

    Sources without a weight, or with one of 0 or less, have no rate.  A null
    source is a source like any other."""
    sizes = documents.groupBy(F.col(source).alias("source")).agg(F.sum(F.coalesce(F.length(text), F.lit(0)) + 1).alias("size"))
    weighed = weights.where("weight > 0").select(F.col("source").alias("named"), "weight")
    joined = sizes.join(weighed, F.col("source").eqNullSafe(F.col("named")))
    total = sizes.agg(F.sum("size").alias("all")).crossJoin(joined.agg(F.sum("weight").alias("weights")))  # one row each
    return joined.join(F.broadcast(total)).select("source", (F.col("weight") / F.col("weights") * F.col("all") * epochs / F.col("size")).alias("rate"))


def mixed(documents: DataFrame, weights: DataFrame, *, doc_id: str = "doc_id", source: str = "source", text: str = "text",
          copy: str = "copy", epochs: float = 1.0, seed: int = 0) -> DataFrame:
    """The documents repeated to their sources' target weights, in random order.

    A column ``copy`` counts a document's appearances from 1 (a column with that
    name is replaced).  Rows equal in id and text are drawn alike.  Documents of
    sources without a weight are left out."""
    rates = written(repetition_rates(documents, weights, source=source, text=text, epochs=epochs))
    few = rates.count() <= BROADCAST_SOURCES
    rates = rates.select(F.col("source").alias("named"), "rate")
    rows = documents.select(F.struct("*").alias("row"), F.col(source).alias("source"), F.xxhash64(doc_id, text).alias("key"))
    # Beyond that many sources Spark picks the join, and splits the partitions of large sources.
    rows = rows.join(F.broadcast(rates) if few else rates, F.col("source").eqNullSafe(F.col("named")))
    copies = (rows.withColumn("n", poisson(F.col("rate"), F.col("key"), seed=seed)).where("n > 0")
              .select("row", "key", F.explode(F.sequence(F.lit(1), F.col("n"))).alias("copy"))
              .withColumn("place", F.xxhash64("key", "copy", F.lit(seed + 1))))
    return (copies.repartition("place").sortWithinPartitions("place")
            .select(*(F.col("row")[c].alias(c) for c in documents.columns if c != copy), F.col("copy").alias(copy)))
