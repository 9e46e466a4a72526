"""Numbered lines of text files, read in parallel.

Spark's line reader splits large files into many tasks but does not say
which line of its file a row is.  Line numbers are recovered from the
split layout: within a task rows arrive in read order, every file split is
one contiguous run of them, and a small per-split count table gives each
split its offset within the file.  The split table has one row per file
split (input bytes / split size) and is broadcast after a count proves it
small.

Ids follow the scan's partitioning, which is fixed by the file listing, so
re-reading the same files (after a lost executor, or by the two branches
of the join) gives the same numbers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from censusflow.operators.joins import broadcast_if_small

# File splits still cheap to broadcast: about 10 MB of split rows.
MAX_BROADCAST_SPLITS = 200_000


def read_lines(spark: SparkSession, path: str, recursive: bool = True) -> DataFrame:
    """Lines of the text files at ``path`` with their file and split start.

    Lines split at LF; a trailing CR is removed later by ``number_lines``.
    Columns: file_path, file_name, block_start, line.
    """
    reader = spark.read.format("text").option("lineSep", "\n").option("recursiveFileLookup", recursive)
    return reader.load(path).select(
        F.col("_metadata.file_path").alias("file_path"),
        F.col("_metadata.file_name").alias("file_name"),
        F.col("_metadata.file_block_start").alias("block_start"),
        F.col("value").alias("line"),
    )


def with_read_order(rows: DataFrame) -> DataFrame:
    """Add ``_row``, an id increasing in read order within each task.

    Apply to rows exactly as the line reader produced them (no shuffle in
    between).
    """
    return rows.withColumn("_row", F.monotonically_increasing_id())


def split_offsets(ided: DataFrame) -> DataFrame:
    """One row per file split of ``with_read_order`` rows: file_path,
    file_name, block_start, its first row id, its row count and
    ``_offset``, the number of lines in the file's earlier splits."""
    splits = ided.groupBy("file_path", "file_name", "block_start").agg(
        F.min("_row").alias("_first_row"), F.count(F.lit(1)).alias("_rows"))
    before = Window.partitionBy("file_path").orderBy("block_start").rowsBetween(Window.unboundedPreceding, -1)
    return splits.withColumn("_offset", F.coalesce(F.sum("_rows").over(before), F.lit(0)))


def first_path_per_name(splits: DataFrame) -> DataFrame:
    """Keep the splits of one file per file name (the path that sorts
    first), so a file delivered twice in different folders counts once."""
    chosen = splits.groupBy("file_name").agg(F.min("file_path").alias("file_path"))
    return splits.join(chosen, on=["file_name", "file_path"])


def number_lines(ided: DataFrame, splits: DataFrame | None = None,
                 max_broadcast_splits: int = MAX_BROADCAST_SPLITS) -> DataFrame:
    """(file_path, file_name, line_no, line) from ``with_read_order`` rows
    carrying ``file_path``, ``file_name`` and ``block_start``.

    ``splits`` (from ``split_offsets``, possibly narrowed to some files)
    defaults to all splits of ``ided``; rows of splits left out are dropped.
    """
    splits = split_offsets(ided) if splits is None else splits
    splits = splits.select("file_path", "block_start", "_first_row", "_offset")
    numbered = ided.join(broadcast_if_small(splits, max_broadcast_splits), on=["file_path", "block_start"])
    return numbered.select(
        "file_path",
        "file_name",
        (F.col("_offset") + F.col("_row") - F.col("_first_row") + 1).cast("bigint").alias("line_no"),
        F.regexp_replace("line", "\r$", "").alias("line"),
    )


def read_numbered_lines(spark: SparkSession, path: str, recursive: bool = True) -> DataFrame:
    """(file_path, file_name, line_no, line) for every line of the files at
    ``path``, line numbers starting at 1 in each file."""
    return number_lines(with_read_order(read_lines(spark, path, recursive)))
