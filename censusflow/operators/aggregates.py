"""Grouped totals, counts and the sex pivot."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from censusflow.schema import FEMALE, MALE

SEX_COLUMNS = {MALE: "male", FEMALE: "female"}


def group_totals(obs: DataFrame, keys: Sequence[str], value: str = "value", name: str = "total") -> DataFrame:
    """Exact sum of ``value`` per key; NULL when a group has no number."""
    return obs.groupBy(*keys).agg(F.sum(value).alias(name))


def count_at_least(totals: DataFrame, total_col: str, threshold: int | float,
                   by: Sequence[str], counted: str, name: str = "count") -> DataFrame:
    """Per ``by`` group, how many rows have ``total_col >= threshold``.

    ``count(counted)`` skips NULL ``counted`` values; groups with no row at
    the threshold are absent, not 0.
    """
    return (totals.where(F.col(total_col) >= F.lit(threshold))
            .groupBy(*by).agg(F.count(counted).alias(name)))


def pivot_by_label(df: DataFrame, by: Sequence[str], measures: Mapping[str, Column],
                   label_col: str = "sex", labels: Mapping[str, str] = SEX_COLUMNS) -> DataFrame:
    """Turn label rows into columns: for each measure and label, the sum of
    the measure over rows whose label matches exactly, 0 when none does.

    Output columns are named ``<prefix><label column>`` for each
    ``prefix -> measure`` in ``measures`` (use an empty prefix for one).
    The label set is fixed, so this is one aggregate with no extra pass to
    discover pivot values.
    """
    aggs = []
    for prefix, measure in measures.items():
        for label, suffix in labels.items():
            aggs.append(F.sum(F.when(F.col(label_col) == label, measure).otherwise(F.lit(0)))
                        .alias(prefix + suffix))
    return df.groupBy(*by).agg(*aggs)
