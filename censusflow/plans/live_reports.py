"""Reports that stay current while census files arrive, without rereading earlier ones.

Each has a ``KeptResults`` that a stream of lines feeds, and a function that
reads the report from what was kept, after any batch.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from censusflow.operators.snapshot import SERIES, latest_year_totals
from censusflow.plans import reports
from censusflow.sources.census_lines import census_observations
from censusflow.sources.releases import RELEASE, Releases
from censusflow.streaming.kept_results import KeptResults

DELIVERED_LINES = "file_name string, line_no bigint, line string"
RELEASED_LINES = "file_name string, release_no bigint, line_no bigint, line string"

# Ranks of a sketch of this size are off by 0.1 % (standard deviation).
SKETCH_SIZE = 2048
QUANTILES = {"p10": 0.10, "p25": 0.25, "p50": 0.50, "p75": 0.75, "p90": 0.90, "p99": 0.99}
_LARGEST = 2**63 - 1


def kept_release_totals(state_dir: str) -> KeptResults:
    """Keeps the newest year's total of each city series for every release."""
    def summarise(lines: DataFrame) -> dict[str, DataFrame]:
        found = Releases(lines)
        totals = latest_year_totals(found.observations, [RELEASE, *SERIES])
        return {"complete": found.layouts.where("complete").select(f"{RELEASE}.*"),
                "totals": totals.select(f"{RELEASE}.*", *SERIES, "year", "value")}

    return KeptResults(state_dir, ["file_name", "release_no"], summarise)


def live_country_totals(spark: SparkSession, kept: KeptResults) -> DataFrame:
    """Inhabitants per country by the newest complete release of each file.

    A series' newest year is sought over all files.  An older release that arrives
    late changes nothing.  Columns: country, inhabitants."""
    newest = kept.latest(spark, "complete").groupBy("file_name").agg(F.max("release_no").alias("release_no"))
    return reports.country_totals(kept.latest(spark, "totals").join(newest, ["file_name", "release_no"]))


def _in_ten_thousandths(value: Column) -> Column:
    """A decimal(20,4) as a whole number; beyond 922 trillion, the last one there is."""
    return F.coalesce((value * 10_000).try_cast("bigint"), F.when(value > 0, _LARGEST).otherwise(-_LARGEST))


def kept_city_sizes(state_dir: str, named: str) -> KeptResults:
    """Keeps a quantile sketch of the published city sizes per year and city type for
    every file whose name contains ``named``."""
    def summarise(lines: DataFrame) -> dict[str, DataFrame]:
        sizes = census_observations(lines.where(F.col("file_name").contains(named))).where("year is not null and value is not null")
        return {"sizes": sizes.groupBy("file_name", "year", "city_type").agg(
            F.count("*").alias("figures"), F.kll_sketch_agg_bigint(_in_ten_thousandths(F.col("value")), SKETCH_SIZE).alias("sketch"))}

    return KeptResults(state_dir, ["file_name"], summarise)


def city_size_quantiles(spark: SparkSession, kept: KeptResults) -> DataFrame:
    """Quantiles of the published city sizes per year and city type, from merged sketches.

    Each is a published size.  Groups of up to ``SKETCH_SIZE`` figures are exact.
    Columns: year, city_type, figures (how many), p10, p25, p50, p75, p90, p99."""
    merged = kept.latest(spark, "sizes").groupBy("year", "city_type").agg(
        F.sum("figures").alias("figures"), F.kll_merge_agg_bigint("sketch", SKETCH_SIZE).alias("sketch"))
    size = {name: F.kll_sketch_get_quantile_bigint("sketch", F.lit(rank)) for name, rank in QUANTILES.items()}
    return merged.select("year", "city_type", "figures", *((q.cast("decimal(20,0)") / 10_000).cast("decimal(20,4)").alias(name) for name, q in size.items()))
