"""Census CSV files read by path with Spark's CSV reader.

The eleven columns bind by header name, whatever their order; extra
columns are dropped, and a missing one is an error.  Fields follow RFC 4180
(doubled quotes inside quoted fields).  All files under one path must share
one header layout, since Spark binds every file to the first file's
columns.  The footnote trailer is not recognised by Spark's CSV reader: its short lines
drop out only while the ``Value`` column lies beyond their two fields.
``read_census_files`` applies the full delivery rules (trailer, per-file
header, rejected files) to files by path.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from censusflow.schema import HEADER_TO_COLUMN
from censusflow.sources.census_lines import census_observations
from censusflow.sources.lake import type_observations
from censusflow.sources.text_lines import read_numbered_lines


def read_csv_text(spark: SparkSession, path: str) -> DataFrame:
    """The files at ``path`` as text columns named by their header."""
    return (spark.read.option("header", True).option("escape", '"').option("mode", "PERMISSIVE")
            .option("enforceSchema", False).csv(path))


def missing_headers(raw: DataFrame) -> list[str]:
    """Required header names absent from ``raw``, in the published order."""
    return [h for h in HEADER_TO_COLUMN if h not in raw.columns]


def normalize_columns(raw: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Pick the eleven census columns by header name and rename them, after
    the ``keep`` columns; drop rows with a blank value (empty fields are
    NULL)."""
    missing = missing_headers(raw)
    if missing:
        raise ValueError(f"census file lacks required columns: {missing}")
    picked = raw.select(*keep, *[F.col(f"`{h}`").alias(c) for h, c in HEADER_TO_COLUMN.items()])
    return picked.where(F.col("value").isNotNull() & (F.col("value") != ""))


def read_csv(spark: SparkSession, path: str) -> DataFrame:
    """Typed observations from the census CSV files at ``path``."""
    return type_observations(normalize_columns(read_csv_text(spark, path)))


def read_census_files(spark: SparkSession, path: str) -> DataFrame:
    """Typed observation rows of the census CSV files at ``path``, with the
    delivery rules of the line-table ingest: columns bound by each file's
    own header, the footnote trailer and everything after it left out,
    files lacking a required column skipped.

    Files are read as numbered lines in parallel (a large file spreads over
    many tasks) and parsed like a line table.  Files of the same name in
    different folders are different files.  Columns: file_name, line_no, the
    eleven observation columns and file_path.
    """
    lines = read_numbered_lines(spark, path).select("file_path", "line_no", "line")
    found = census_observations(lines, key="file_path")
    # Paths are URL-encoded, in which a plus sign stands for itself.
    name = F.url_decode(F.replace(F.element_at(F.split("file_path", "/"), -1), F.lit("+"), F.lit("%2B")))
    return found.select(name.alias("file_name"), *(c for c in found.columns if c != "file_path"), "file_path")
