"""Latest snapshot of each city series."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SERIES = ("country", "city", "city_type")


def join_back(rows: DataFrame, summary: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Inner-join a per-key summary back to the rows it was computed from,
    matching NULL keys too.  Summary keys are renamed first so the join of a
    DataFrame with its own aggregate is unambiguous."""
    renamed = summary.select(*[F.col(c).alias(f"_k_{c}") if c in keys else F.col(c) for c in summary.columns])
    cond = [rows[k].eqNullSafe(renamed[f"_k_{k}"]) for k in keys]
    return rows.join(renamed, on=cond, how="inner").drop(*[f"_k_{k}" for k in keys])


def latest_snapshot(obs: DataFrame, keys: Sequence[str] = SERIES, order_col: str = "year") -> DataFrame:
    """Every row of each series' newest year.

    All rows of that year are kept (a census next to an estimate, several
    records), so later sums add them all.  Years compare as numbers; a row
    with no readable year loses to any real year (and wins only when the
    series has no readable year at all).

    The newest year per series is an aggregate combined map-side, joined
    back to the rows on the series key and year (NULL keys match).  Rows are
    never gathered per series by a window, so adaptive execution can split
    the join's partitions if one series is very large.
    """
    newest = obs.groupBy(*keys).agg(F.max(order_col).alias(order_col))
    return join_back(obs, newest, [*keys, order_col])


def newest_rows(per_year: DataFrame, keys: Sequence[str], order_col: str = "year") -> DataFrame:
    """Rows of the newest year per series of a small per-year table.

    A window ranks the years of each series; use it on tables with a
    bounded number of rows per series (one per year and label), where it
    needs no join and Spark cuts each partition to the newest year early.
    """
    w = Window.partitionBy(*keys).orderBy(F.col(order_col).desc_nulls_last())
    return per_year.withColumn("_rank", F.dense_rank().over(w)).where(F.col("_rank") == 1).drop("_rank")


def latest_year_totals(obs: DataFrame, keys: Sequence[str] = SERIES, extra: Sequence[str] = (),
                       value: str = "value", order_col: str = "year") -> DataFrame:
    """Per series (and ``extra`` keys), the exact sum of ``value`` over the
    rows of the series' newest year.

    Same result as summing ``latest_snapshot`` rows, but rows are first summed
    per (series, year, extra) with a map-side combine, so a series or a
    record with an enormous number of rows costs each task one partial row
    per year.  The newest year is then picked per series over that small
    table (it is chosen across ``extra`` keys, not per key).  A year whose
    values are all unreadable still counts as the newest and sums to NULL.
    Columns: keys, order_col, extra, value.
    """
    per_year = obs.groupBy(*keys, order_col, *extra).agg(F.sum(value).alias(value))
    return newest_rows(per_year, keys, order_col)
