"""Totals as they were once published, and the rank of each city in the world."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from censusflow.functions import truncate
from censusflow.operators.joins import broadcast_if_small
from censusflow.operators.ranking import summed_before
from censusflow.operators.snapshot import SERIES, join_back
from censusflow.plans.city_figures import AREA_SERIES, RECORD, latest_published, named_figures

_EVER = -(2**31)  # a missing year is older than any
_NEVER = 2**31


def country_totals_over_time(totals_obs: DataFrame) -> DataFrame:
    """Each country's total of its cities' newest figures for every year of publication.

    A version of a record is known from its source year until the next version's,
    though not before the year it counts.  A year is a series' newest from when
    its first record is known until that of a later year is.  A figure counts while
    both hold.  So every record gives two changes of its country's total, and
    these are added up over the few years there are.

    Columns: country, known_from, known_to (years, both included), inhabitants.
    """
    year, source = F.coalesce(F.col("year").cast("long"), F.lit(_EVER)), F.coalesce(F.col("source_year").cast("long"), F.lit(_EVER))
    versions = totals_obs.groupBy(*RECORD, "source_year").agg(F.max("value").alias("value"))
    versions = versions.withColumn("known", F.greatest(year, source))
    record = Window.partitionBy(*RECORD).orderBy(F.col("source_year").asc_nulls_first())  # one row a source year
    versions = versions.withColumn("until", F.coalesce(F.lead("known").over(record), F.lit(_NEVER))).where("known < until")

    first_known = versions.groupBy(*SERIES, "year").agg(F.min("known").alias("newest_from"))
    later = Window.partitionBy(*SERIES).orderBy(F.col("year").asc_nulls_first()).rowsBetween(1, Window.unboundedFollowing)  # one row a year
    newest = first_known.withColumn("newest_until", F.coalesce(F.min("newest_from").over(later), F.lit(_NEVER))).where("newest_from < newest_until")
    counted = join_back(versions.where("value is not null").select(*SERIES, "year", "value", "known", "until"), newest, [*SERIES, "year"])
    counted = counted.select("country", "value", F.greatest("known", "newest_from").alias("start"), F.least("until", "newest_until").alias("end")).where("start < end")

    sides = F.array(F.struct(F.col("start").alias("at"), F.col("value").cast("decimal(38,4)").alias("change"), F.lit(1).alias("figures")),
                    F.struct(F.col("end").alias("at"), (-F.col("value")).cast("decimal(38,4)").alias("change"), F.lit(-1).alias("figures")))
    changes = counted.select("country", F.explode(sides).alias("side")).groupBy("country", "side.at").agg(
        F.sum("side.change").alias("change"), F.sum("side.figures").alias("figures"))
    country = Window.partitionBy("country").orderBy("at")  # one row a year
    return changes.select(
        "country", F.col("at").alias("known_from"), (F.coalesce(F.lead("at").over(country), F.lit(_NEVER)) - 1).alias("known_to"),
        truncate(F.sum("change").over(country)).alias("inhabitants"), F.sum("figures").over(country).alias("figures")).where("figures > 0").drop("figures")


def figures_as_of_request(runs: DataFrame, totals_obs: DataFrame) -> DataFrame:
    """The country totals as published by the end of each valid request's period.

    Requests with the same end share their figures.  Columns: request_id, country, inhabitants.
    """
    asked = runs.where("status = 'ok'").select("request_id", "period_end")
    ends = broadcast_if_small(asked.select("period_end").distinct())
    totals = country_totals_over_time(totals_obs)
    at_ends = totals.join(ends, F.col("period_end").between(F.col("known_from"), F.col("known_to")))
    return asked.join(at_ends, "period_end").select("request_id", "country", "inhabitants")


def world_city_ranks(totals_obs: DataFrame) -> DataFrame:
    """Each city's rank by size among all cities of its type and area, in every year it was counted.

    A city without a reading in a year keeps its latest size.  Equal sizes share a rank.

    Columns: the series, year, size, world_rank, ranked (how many cities have a size then).
    """
    readings = named_figures(totals_obs).groupBy(*AREA_SERIES, "year").agg(latest_published().alias("size"))
    series = Window.partitionBy(*AREA_SERIES).orderBy("year")  # one row a year
    spans = readings.withColumn("until", F.coalesce(F.lead("year").over(series).cast("long"), F.lit(_NEVER)))
    years = broadcast_if_small(readings.select(F.col("year").alias("at")).distinct())
    group = ("city_type", "area", "at")
    sizes = spans.join(years, (F.col("at") >= F.col("year")) & (F.col("at") < F.col("until"))).groupBy(*group, "size").agg(F.count("*").alias("cities"))
    placed = summed_before(sizes, "cities", *(F.col(c) for c in group), F.col("size").desc(), name="larger")
    groups = placed.groupBy(*group).agg(F.min("larger").alias("others"), F.sum("cities").alias("ranked"))
    ranks = join_back(placed, groups, group).select(
        "city_type", "area", F.col("at").alias("year"), "size", (F.col("larger") - F.col("others") + 1).alias("world_rank"), "ranked")
    return join_back(readings, ranks, ["city_type", "area", "year", "size"]).select(*AREA_SERIES, "year", "size", "world_rank", "ranked")
