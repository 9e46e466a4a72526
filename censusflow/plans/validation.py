"""Pre-ingest check of delivered census CSV files.

One row per file: which required columns its header lacks, which other
columns it has, how many data lines it holds, how many of those are short
(fewer fields than the header) and how many would become observation rows.
The per-line counts are one aggregate combined map-side, so no line is
shuffled and a very large file costs one partial row per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from censusflow.sources.census_lines import data_lines, file_layouts


def validate_census_files(lines: DataFrame, key: str = "file_name") -> DataFrame:
    """Columns: key, missing_columns, extra_columns, data_lines, short_lines,
    kept_rows (0 for a file that lacks a required column)."""
    layouts = file_layouts(lines, key)
    data = data_lines(lines, layouts, key)
    value = F.get(F.col("fields"), F.col("pos_value") - 1)
    counts = data.groupBy(key).agg(
        F.count(F.lit(1)).alias("data_lines"),
        F.count_if(F.size("fields") < F.size("header")).alias("short_lines"),
        F.count_if(F.col("complete") & (value != "")).alias("kept_rows"),
    )
    return layouts.join(counts, on=key, how="left").select(
        key,
        "missing_columns",
        "extra_columns",
        F.coalesce("data_lines", F.lit(0)).cast("bigint").alias("data_lines"),
        F.coalesce("short_lines", F.lit(0)).cast("bigint").alias("short_lines"),
        F.coalesce("kept_rows", F.lit(0)).cast("bigint").alias("kept_rows"),
    )

