"""Census CSV deliveries held one row per line: layout, data lines, typed rows.

Input is a DataFrame with a file key column (a file name or a URL), a
1-based ``line_no`` and the ``line`` text.  Line 1 of a file is its header;
columns bind by exact header name, so files may order columns differently
or carry extra ones.  The first line whose first field is ``footnoteSeqID``
starts the footnote trailer; it and every later line are not data.

Plan shape, chosen so no line is ever shuffled:

1. A *layout* row per file (header, trailer start, column positions) is
   built from two small inputs: the file keys with their first trailer marker
   (a map-side combined aggregate, one row per file per task however large a
   file is) and the header lines.
2. The layout table (one row per file) is joined back to the lines.  It is
   broadcast after a count proves it small; otherwise a shuffle join is used
   and adaptive execution splits a hot file's partitions.
3. Field splitting, binding and casting are per-line expressions in
   generated JVM code.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from censusflow.functions import blank_to_null, csv_fields, first_csv_field, read_decimal, read_int
from censusflow.operators.joins import DEFAULT_MAX_BROADCAST_ROWS, broadcast_if_small
from censusflow.schema import FOOTNOTE_MARKER, HEADER_TO_COLUMN, OBSERVATION_TYPES, REQUIRED_HEADERS

_POS = "pos_"


def _required() -> Column:
    return F.array(*[F.lit(h) for h in REQUIRED_HEADERS])


def file_layouts(lines: DataFrame, key: str = "file_name") -> DataFrame:
    """One row per file: its header fields, where its trailer starts, and
    the 1-based position of each required column (0 when absent).

    Columns: key, header array<string>, trailer_start bigint (NULL when the
    file has no trailer), missing_columns, extra_columns, pos_<column> ints,
    complete boolean.
    """
    # Two small inputs: each file's trailer, as the least number of a marker line,
    # which is hash-aggregated map-side (a cheap substring test comes first, so only
    # candidates are split), and the header lines (line_no = 1 reaches the Parquet scan).
    marker = (F.instr(F.col("line"), FOOTNOTE_MARKER) > 0) & (first_csv_field("line") == F.lit(FOOTNOTE_MARKER))
    files = lines.groupBy(key).agg(F.min(F.when(marker, F.col("line_no"))).alias("trailer_start"))
    headers = lines.where(F.col("line_no") == 1).select(key, F.col("line").alias("_header_line")).dropDuplicates([key])
    per_file = files.join(headers, on=key, how="left")
    header = F.coalesce(csv_fields("_header_line"), F.array().cast("array<string>"))
    laid = per_file.select(
        key,
        header.alias("header"),
        "trailer_start",
    )
    laid = laid.select(
        "*",
        F.filter(_required(), lambda h: ~F.array_contains(F.col("header"), h)).alias("missing_columns"),
        F.filter(F.col("header"), lambda h: ~F.array_contains(_required(), h)).alias("extra_columns"),
        *[
            F.array_position(F.col("header"), F.lit(h)).cast("int").alias(_POS + c)
            for h, c in HEADER_TO_COLUMN.items()
        ],
    )
    return laid.withColumn("complete", F.size("missing_columns") == 0)


def data_lines(lines: DataFrame, layouts: DataFrame, key: str = "file_name",
               max_broadcast_files: int = DEFAULT_MAX_BROADCAST_ROWS) -> DataFrame:
    """The data lines of every file, split into fields, with the file's layout.

    Data lines come after the header and before the trailer; empty lines are
    skipped.  Adds ``fields`` (array<string>) to the layout columns.
    """
    body = lines.where((F.col("line_no") > 1) & (F.col("line") != ""))
    small = broadcast_if_small(layouts, max_broadcast_files)
    joined = body.join(small, on=key, how="inner")
    joined = joined.where(F.col("trailer_start").isNull() | (F.col("line_no") < F.col("trailer_start")))
    return joined.withColumn("fields", csv_fields("line"))


def field_text(column: str) -> Column:
    """A column's text in rows of ``data_lines``, as delivered."""
    # get() is 0-based and NULL out of range: absent columns and short lines.
    return F.get(F.col("fields"), F.col(_POS + column) - 1)


def bind_observations(data: DataFrame, key: str = "file_name") -> DataFrame:
    """Typed observation rows from data lines of complete files.

    One row per data line whose value field is non-empty.  ``year`` and
    ``source_year`` are read as int, ``value`` as decimal(20,4) (unreadable
    text is NULL); other fields are kept verbatim, empty ones as NULL.
    """
    kept = data.where(F.col("complete") & (field_text("value") != ""))
    cols = []
    for column, dtype in OBSERVATION_TYPES.items():
        raw = blank_to_null(field_text(column))
        if dtype == "int":
            typed = read_int(raw)
        elif dtype.startswith("decimal"):
            typed = read_decimal(raw)
        else:
            typed = raw
        cols.append(typed.alias(column))
    return kept.select(key, F.col("line_no").cast("bigint").alias("line_no"), *cols)


def census_observations(lines: DataFrame, key: str = "file_name",
                        max_broadcast_files: int = DEFAULT_MAX_BROADCAST_ROWS) -> DataFrame:
    """Parse census line files into typed observation rows (see module doc)."""
    layouts = file_layouts(lines, key)
    return bind_observations(data_lines(lines, layouts, key, max_broadcast_files), key)


def rejected_files(layouts: DataFrame, key: str = "file_name") -> DataFrame:
    """Files lacking a required column, with the missing names in header order."""
    return layouts.where(~F.col("complete")).select(key, "missing_columns")
