"""City names spelled several ways.

Deliveries sometimes spell one city differently: in upper case, with a
trailing space, or in decomposed Unicode.  Names are matched under the
``UNICODE_CI_RTRIM`` collation (ICU, case-insensitive, trailing spaces
ignored, canonically equivalent forms equal, accents significant), so
``Réloro Låsa``, ``RÉLORO LÅSA`` and ``Réloro Låsa `` match while
``Reloro Lasa`` does not.  Matching runs in the JVM.

Within a country, the spelling used by the most rows stands for its
group (ties go to the smallest text).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from censusflow.operators.joins import broadcast_if_small

CITY_MATCH = "UNICODE_CI_RTRIM"

# Distinct (country, spelling) pairs still cheap to broadcast.
MAX_BROADCAST_SPELLINGS = 200_000


def spelling_counts(obs: DataFrame, by: Sequence[str] = ("country",), city: str = "city") -> DataFrame:
    """Per ``by`` and spelling: rows, the matched group and its chosen
    spelling.  Columns: by, spelling, rows, canonical."""
    counts = (obs.where(F.col(city).isNotNull()).groupBy(*by, F.col(city).alias("spelling"))
              .agg(F.count(F.lit(1)).alias("rows")))
    matched = F.collate("spelling", CITY_MATCH)
    w = Window.partitionBy(*by, matched).orderBy(F.col("rows").desc(), F.col("spelling").asc())
    return counts.withColumn("canonical", F.first("spelling").over(w))


def city_spellings(obs: DataFrame, by: Sequence[str] = ("country",), city: str = "city") -> DataFrame:
    """Cities spelled more than one way: one row per spelling of such a
    city.  Columns: by, city (the chosen spelling), spelling, rows."""
    counts = spelling_counts(obs, by, city)
    w = Window.partitionBy(*by, "canonical")
    multi = counts.withColumn("_n", F.count(F.lit(1)).over(w)).where(F.col("_n") > 1)
    return multi.select(*by, F.col("canonical").alias(city), "spelling", "rows")


def merge_city_spellings(obs: DataFrame, by: Sequence[str] = ("country",), city: str = "city") -> DataFrame:
    """``obs`` with every city name replaced by its group's chosen spelling.

    The spelling table (one row per distinct name) is aggregated map-side
    and joined back; it is broadcast after a count proves it small.
    """
    mapping = spelling_counts(obs, by, city).select(
        *[F.col(k).alias(f"_by_{k}") for k in by], "spelling", "canonical")
    mapping = broadcast_if_small(mapping, MAX_BROADCAST_SPELLINGS)
    cond = [obs[k] == mapping[f"_by_{k}"] for k in by] + [obs[city] == mapping["spelling"]]
    joined = obs.join(mapping, on=cond, how="left")
    cols = [F.coalesce(mapping["canonical"], obs[city]).alias(city) if c == city else obs[c] for c in obs.columns]
    return joined.select(*cols)
