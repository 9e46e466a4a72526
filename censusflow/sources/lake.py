"""Observation tables landed in a lake as Parquet, all fields still text.

The lake receives rows more than once: some rows occur twice identically,
and some are delivered again later with the same content and a newer
``loaded_at``.  A published record counted twice would double its city, so
``prepare_observations`` keeps one row per distinct record before typing.

Copy removal is a grouping on all eleven record fields, combined map-side:
each task sends one row per distinct record it holds, so even a record
delivered millions of times costs one row per task, and the shuffle key
(the whole record) spreads evenly whatever the country or city.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from censusflow.functions import read_decimal, read_int
from censusflow.operators.cities import merge_city_spellings
from censusflow.schema import OBSERVATION_COLUMNS, OBSERVATION_TYPES


def read_lake_table(spark: SparkSession, path: str) -> DataFrame:
    """The raw lake table at ``path`` (Parquet, text fields + loaded_at)."""
    return spark.read.parquet(path)


def type_observations(raw: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Cast the eleven text fields to the observation types, after the
    ``keep`` columns.

    ``year`` and ``source_year`` become int and ``value`` decimal(20,4);
    unreadable text becomes NULL.  Other fields are kept verbatim.
    """
    cols = [F.col(c) for c in keep]
    for c, dtype in OBSERVATION_TYPES.items():
        if dtype == "int":
            cols.append(read_int(c).alias(c))
        elif dtype.startswith("decimal"):
            cols.append(read_decimal(c).alias(c))
        else:
            cols.append(F.col(c))
    return raw.select(*cols)


def prepare_observations(raw: DataFrame, drop_copies: bool = True, merge_spellings: bool = False) -> DataFrame:
    """Typed observations from a raw text table.

    Rows with a blank value are dropped on the raw text (an unreadable
    value is kept: it still marks its year as reported).  With
    ``drop_copies`` rows equal in all eleven record fields count once; with
    ``merge_spellings`` that is decided after each city took its one spelling,
    so a record delivered under two spellings counts once too.
    """
    kept = raw.select(*OBSERVATION_COLUMNS).where(F.col("value").isNotNull() & (F.col("value") != ""))
    if merge_spellings:
        kept = merge_city_spellings(kept)
    if drop_copies:
        kept = kept.dropDuplicates(OBSERVATION_COLUMNS)
    return type_observations(kept)


def read_observations(spark: SparkSession, path: str, drop_copies: bool = True,
                      merge_spellings: bool = False, loaded_before: str | None = None) -> DataFrame:
    """Typed, de-duplicated observations from the lake table at ``path``.

    With ``merge_spellings`` a city spelled several ways within a country
    (case, trailing spaces, Unicode form) takes one spelling, so its
    records form one series (see ``operators.cities``).  With ``loaded_before`` (a timestamp, e.g. ``"2016-01-01 00:00:00+00:00"``)
    only rows that had landed by then are read, so a report can be
    reproduced as it stood at that time; the filter reaches the Parquet
    scan.
    """
    raw = read_lake_table(spark, path)
    if loaded_before is not None:
        raw = raw.where(F.col("loaded_at") < F.to_timestamp(F.lit(loaded_before)))
    return prepare_observations(raw, drop_copies, merge_spellings)
