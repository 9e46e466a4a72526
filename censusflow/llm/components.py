"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .lineage import written


def components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``(node, component)`` for every node that has a link to another one.

    A component's name is its smallest node.  Links have no direction; repeated
    links, links of a node to itself and links with a null end count for
    nothing.  Each round ties every node's larger neighbours, then its smaller
    ones, to the smallest node it knows, which keeps the number of links and
    ends, after a number of rounds that grows with the logarithm of the graph's
    width, with one star for each component.  No node's neighbours are ever
    gathered: only their minimum is, which Spark combines before it shuffles.
    """
    edges = written(
        links.select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low"))
        .where(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col(a) != F.col(b))).distinct()
    )
    before = None
    while True:
        both = edges.unionByName(edges.select(F.col("low").alias("high"), F.col("high").alias("low")))
        # Neighbours above a node go to the smallest of the node and its neighbours.
        least = both.groupBy("high").agg(F.min("low").alias("least"))
        large = (both.join(least, "high").where("low > high")
                 .select(F.col("low").alias("high"), F.least("high", "least").alias("low")).distinct())
        # Neighbours below a node, and the node itself, go to the smallest of them.
        least = large.groupBy("high").agg(F.min("low").alias("least"))
        small = (large.join(least, "high")
                 .select(F.explode(F.array("high", "low")).alias("high"), F.col("least").alias("low"))
                 .where("high != low").distinct())
        edges = written(small)
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(20,0)"))).first()
        if now == before:
            return edges.select(F.col("high").alias("node"), F.col("low").alias("component")).unionByName(
                edges.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct())
        before = now
