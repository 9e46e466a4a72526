"""Period filter, series baselines and growth ratios."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from censusflow.functions import growth_ratio, truncate
from censusflow.operators.aggregates import pivot_by_label
from censusflow.operators.snapshot import join_back

SEX_SERIES = ("country", "city", "city_type", "sex")


def within_period(obs: DataFrame, start: int, end: int, col: str = "year") -> DataFrame:
    """Rows whose year lies in [start, end]; empty when start > end."""
    return obs.where(F.col(col).between(F.lit(start), F.lit(end)))


def series_baseline(obs: DataFrame, series: Sequence[str] = SEX_SERIES) -> DataFrame:
    """Adds ``from_value`` and ``to_value`` to every row of a series.

    ``from_value`` is the series' first value (its earliest year) and
    ``to_value`` the value of the row's own year.  Within a year, records
    are ordered by ``source_year`` and then ``value`` (NULLs first), so the
    choice is deterministic: the baseline takes the earliest-published
    record of the first year and the current value the latest-published
    record of the row's year.

    Rows are summed up once per series and year, with a map-side combine; a
    window finds each series' first year among these few, and one join with
    NULL-safe keys takes both values back to the rows.  Rows without a readable
    value are left out.  Columns: series, year, from_value, to_value.
    """
    rows = obs.where(F.col("value").isNotNull())
    years = Window.partitionBy(*series).orderBy("year")  # one row a year
    summary = series_years(rows, series).select(
        *series, "year", F.first("first_rec").over(years)["value"].alias("from_value"), F.col("last_rec")["value"].alias("to_value"))
    return join_back(rows.select(*series, "year"), summary, [*series, "year"])


def growth_totals(obs: DataFrame, series: Sequence[str] = SEX_SERIES,
                  by: Sequence[str] = ("country", "sex")) -> DataFrame:
    """Per ``by`` group, the baseline and observed totals of the growth ratio.

    Over every row of the period, the baseline side adds the row's series
    first value (``from_value`` of ``series_baseline``) and truncates the sum;
    the observed side adds each row's current-year value truncated
    (``to_value``).  A series with values v1..vn thus counts n * v1 against
    v1 + ... + vn.

    Computed with aggregates only: rows are summarised per (series, year)
    with a map-side combine (row count, first and last record of the year),
    then per series, then per group, so no series or year is ever gathered
    into one task whole.  Columns: by, from_total bigint, to_total bigint.

    Rows without a readable value are left out first, so both sides cover the
    same rows.
    """
    return totals_of_years(series_years(obs, series), series, by)


def series_years(obs: DataFrame, series: Sequence[str] = SEX_SERIES) -> DataFrame:
    """Per series and year: the number of readable rows and the first and last
    published record.  ``totals_of_years`` continues from here, for one period or many."""
    rec = F.struct("source_year", "value")
    return obs.where(F.col("value").isNotNull()).groupBy(*series, "year").agg(
        F.count(F.lit(1)).alias("rows"),
        F.min(rec).alias("first_rec"),
        F.max(rec).alias("last_rec"),
    )


def totals_of_years(per_year: DataFrame, series: Sequence[str] = SEX_SERIES,
                    by: Sequence[str] = ("country", "sex")) -> DataFrame:
    """The totals of ``growth_totals`` from the rows of ``series_years``."""
    per_series = per_year.groupBy(*series).agg(
        F.min(F.struct("year", "first_rec"))["first_rec"]["value"].alias("first_value"),
        F.sum("rows").alias("rows"),
        F.sum(F.col("rows") * truncate(F.col("last_rec")["value"])).alias("to_total"),
    )
    return per_series.groupBy(*by).agg(
        truncate(F.sum(F.col("rows") * F.col("first_value"))).alias("from_total"),
        F.sum("to_total").alias("to_total"),
    )


def growth_ratios(totals: DataFrame, by: Sequence[str] = ("country",)) -> DataFrame:
    """Per ``by`` group, growth ratios overall and per sex from the
    (group, sex) totals of ``growth_totals``.

    Sexes are pivoted (exact labels ``Male`` and ``Female``; 0 when absent)
    and each ratio is observed / baseline, NULL when the baseline is 0.
    Output: ``by``, ``dynamics``, ``dynamics_male``, ``dynamics_female``.
    """
    pivoted = pivot_by_label(totals, by, {"from_": F.col("from_total"), "to_": F.col("to_total")})
    return pivoted.select(
        *by,
        growth_ratio(F.col("to_male") + F.col("to_female"), F.col("from_male") + F.col("from_female")).alias("dynamics"),
        growth_ratio("to_male", "from_male").alias("dynamics_male"),
        growth_ratio("to_female", "from_female").alias("dynamics_female"),
    )
