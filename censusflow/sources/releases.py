"""Published census files that are released again and again, one row per physical line.

Each release is a whole file.  Unlike deliveries, a quoted field may run over
several lines; those lines are put together before the file is parsed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from censusflow.session import staging_dir
from censusflow.sources.census_lines import bind_observations, data_lines, file_layouts

BLOCK_LINES = 50_000
RELEASE = "release"  # a file's name and release number


def joined_lines(lines: DataFrame, key: str = RELEASE, block_lines: int = BLOCK_LINES) -> DataFrame:
    """``(key, line_no, line)`` with the lines of a quoted field put together, as
    one line that has the first one's number.

    A line begins a record if an even number of quotes comes before it in its
    file.  Quotes are counted in blocks of lines, and what a block needs to know of
    the blocks before it is one row each, so a file of any length is spread over tasks.
    """
    at = F.floor((F.col("line_no") - 1) / block_lines)
    odd = F.length("line") - F.length(F.replace("line", F.lit('"'), F.lit("")))
    within = Window.partitionBy(key, "block").orderBy("line_no")
    before = within.rowsBetween(Window.unboundedPreceding, -1)
    counted = lines.select(key, "line_no", "line", at.alias("block"), odd.alias("quotes"))
    counted = counted.withColumn("inside", F.coalesce(F.sum("quotes").over(before), F.lit(0)) % 2)

    # Where a record of the block begins last, if quotes come out even before the block, or odd.
    blocks = counted.groupBy(key, "block").agg(
        F.sum("quotes").alias("quotes"), F.max(F.when(F.col("inside") == 0, F.col("line_no"))).alias("last_even"),
        F.max(F.when(F.col("inside") == 1, F.col("line_no"))).alias("last_odd"))
    earlier = Window.partitionBy(key).orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.withColumn("open", F.coalesce(F.sum("quotes").over(earlier), F.lit(0)) % 2)
    begun = F.max(F.when(F.col("open") == 0, F.col("last_even")).otherwise(F.col("last_odd"))).over(earlier)
    blocks = blocks.select(F.col(key).alias("_key"), F.col("block").alias("_block"), "open", begun.alias("begun"))

    lines = counted.join(blocks, (F.col(key) == F.col("_key")) & (F.col("block") == F.col("_block")))
    begins = F.when(F.col("inside") == F.col("open"), F.col("line_no"))
    lines = lines.withColumn("first", F.coalesce(F.max(begins).over(within), "begun"))
    together = F.transform(F.sort_array(F.collect_list(F.struct("line_no", "line"))), lambda one: one["line"])
    return lines.groupBy(key, "first").agg(F.array_join(together, "\n").alias("line")).select(key, F.col("first").alias("line_no"), "line")


class Releases:
    """The parsed releases of a table ``(file_name, release_no, line_no, line)``.

    ``layouts``: one row for each release, as ``census_lines.file_layouts`` gives
    them.  ``observations``: the typed rows of the complete ones.  Both are
    keyed by ``release``.  Joined lines are written once, under the checkpoint folder."""

    def __init__(self, lines: DataFrame):
        spark = lines.sparkSession
        path = staging_dir(spark, "release-lines")
        joined_lines(lines.select(F.struct("file_name", "release_no").alias(RELEASE), "line_no", "line")).write.parquet(path)
        parsed = spark.read.parquet(path)
        self.layouts = file_layouts(parsed, RELEASE)
        self.observations = bind_observations(data_lines(parsed, self.layouts, RELEASE), RELEASE)

    def passed_over(self) -> DataFrame:
        """Releases that lack a required column: file_name, release_no, missing_columns."""
        return self.layouts.where("not complete").select(f"{RELEASE}.*", "missing_columns")

    def complete(self) -> DataFrame:
        """``(release, next_release)`` of complete releases; the newest of a file has no next one."""
        file = Window.partitionBy(f"{RELEASE}.file_name").orderBy(f"{RELEASE}.release_no")
        return self.layouts.where("complete").select(RELEASE, F.lead(RELEASE).over(file).alias("next_release"))

    def newest(self) -> DataFrame:
        """The observations of each file's newest complete release."""
        return self.observations.join(self.complete().where("next_release is null").select(RELEASE), RELEASE)
