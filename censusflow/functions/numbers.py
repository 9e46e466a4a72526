"""Numeric expressions.

Census values arrive as text.  They are read once, leniently: text that is
not a number becomes NULL instead of failing the job, whatever the
session's ANSI setting.  Totals are exact decimals until a report truncates
them, so results do not depend on the order rows are added in.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _as_col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def read_int(c: Column | str) -> Column:
    """Text to int; unreadable text (``2012*``, ``2012.0``, blanks) is NULL."""
    return _as_col(c).try_cast("int")


def read_decimal(c: Column | str) -> Column:
    """Text to decimal(20,4); unreadable text (``n/a``, ``1 234``, ``NaN``) is NULL.

    Surrounding spaces are ignored and a fifth decimal is rounded half up.
    """
    return _as_col(c).try_cast("decimal(20,4)")


def truncate(c: Column | str) -> Column:
    """Drop the fraction (toward zero), giving a bigint."""
    return _as_col(c).try_cast("bigint")


def share(part: Column | str, total: Column | str) -> Column:
    """part / total as a double; NULL when the total is 0 or NULL."""
    return F.try_divide(_as_col(part).cast("double"), _as_col(total).cast("double"))


def growth_ratio(observed: Column | str, baseline: Column | str) -> Column:
    """observed / baseline as a double; NULL when the baseline is 0 or NULL."""
    return F.try_divide(_as_col(observed).cast("double"), _as_col(baseline).cast("double"))


def percent_change(ratio: Column | str) -> Column:
    """(ratio - 1) * 100, signed."""
    return (_as_col(ratio) - F.lit(1)) * F.lit(100)


def round2(c: Column | str) -> Column:
    """Round to two places, halves away from zero."""
    return F.round(_as_col(c), 2)
