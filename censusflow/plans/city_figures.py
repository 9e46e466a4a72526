"""Reports on the figures a city publishes over the years.

All of them take typed observations.  A series is one city of one type and
area; a city keeps its series when a delivery spells its name in other case,
with surrounding spaces or in decomposed Unicode.  Repeated rows change nothing.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from censusflow.schema import FEMALE, MALE

AREA_SERIES = ("country", "city", "city_type", "area")
RECORD = ("country", "year", "area", "sex", "city", "city_type", "record_type")
SLIP_FACTOR = 5
LEAST_FIGURES = 3


def _composed(name: Column) -> Column:
    """Unicode's composed form (NFC), for which Spark has no function."""
    def compose(names: pd.Series) -> pd.Series:
        return names.str.normalize("NFC")

    return F.pandas_udf(compose, "string")(name)


def merged_name(city: Column) -> Column:
    """One name for all that differ only in case, surrounding spaces or Unicode form."""
    return _composed(F.lower(F.trim(city)))


def named_figures(obs: DataFrame) -> DataFrame:
    """The rows with a city name, a year and a value, the name in lower case,
    trimmed and composed."""
    readable = obs.where("year is not null and value is not null and trim(city) != ''")
    return readable.withColumn("city", merged_name(F.col("city")))


def latest_published(only: Column | None = None) -> Column:
    """The value of the record with the latest source year, then the largest value."""
    record = F.struct("source_year", "value")
    return F.max(record if only is None else F.when(only, record))["value"]


def yearly_readings(obs: DataFrame) -> DataFrame:
    """``(series, year, value)``: what is now published for each series and year."""
    return named_figures(obs).groupBy(*AREA_SERIES, "year").agg(latest_published().alias("value"))


def usual_readings(readings: DataFrame) -> DataFrame:
    """One row for each series with its ``readings``, an array of (year, value double)
    in order of years, without those far from the series' median: they are likely
    in another unit."""
    value = F.col("value").cast("double")
    series = readings.groupBy(*AREA_SERIES).agg(  # one reading a year, so a series is small
        F.median(value).alias("median"), F.sort_array(F.collect_list(F.struct("year", value.alias("value")))).alias("readings"))
    usual = F.filter("readings", lambda r: (r["value"] < SLIP_FACTOR * F.col("median")) & (SLIP_FACTOR * r["value"] > F.col("median")))
    return series.select(*AREA_SERIES, usual.alias("readings"))


def yearly_figures(totals_obs: DataFrame) -> DataFrame:
    """A figure for every year of each series (see ``filled_in``)."""
    return filled_in(yearly_readings(totals_obs).withColumn("value", F.col("value").cast("double")))


def filled_in(readings: DataFrame) -> DataFrame:
    """A figure for every year from a series' first to its last reading: the published
    one, or one on the straight line between those before and after.

    Columns: the series, year, figure double, is_read (published, not filled in).
    """
    series = Window.partitionBy(*AREA_SERIES).orderBy("year")  # one row a year
    spans = readings.withColumns({"next_year": F.lead("year").over(series), "next_value": F.lead("value").over(series)})
    figures = spans.withColumn("at", F.explode(F.sequence("year", F.coalesce(F.col("next_year") - 1, "year"))))
    grown = (F.col("next_value") - F.col("value")) * (F.col("at") - F.col("year")) / (F.col("next_year") - F.col("year"))
    return figures.select(*AREA_SERIES, F.col("at").alias("year"), (F.col("value") + F.coalesce(grown, F.lit(0.0))).alias("figure"),
                          (F.col("at") == F.col("year")).alias("is_read"))


def country_yearly_totals(totals_obs: DataFrame) -> DataFrame:
    """Inhabitants per country, city type, area and year over all cities that have
    a figure then, published or filled in.

    Columns: country, city_type, area, year, inhabitants double, cities_read and
    cities_filled (how many figures are published and how many filled in).
    """
    return yearly_figures(totals_obs).groupBy("country", "city_type", "area", "year").agg(
        F.sum("figure").alias("inhabitants"), F.count_if("is_read").alias("cities_read"), F.count_if(~F.col("is_read")).alias("cities_filled"))


def sex_sum_reconciliation(obs: DataFrame, is_total: Column, is_by_sex: Column) -> DataFrame:
    """Each city's published total, male and female counts side by side, by year.

    ``is_total`` and ``is_by_sex`` tell which rows give totals and which give
    counts by sex.  ``difference`` is male + female - total, NULL where one is missing.
    """
    male, female = (is_by_sex & (F.col("sex") == label) for label in (MALE, FEMALE))
    counts = named_figures(obs.where(is_total | male | female)).groupBy(*AREA_SERIES, "year").agg(
        latest_published(is_total).alias("total"), latest_published(male).alias("male"), latest_published(female).alias("female"))
    return counts.withColumn("difference", (F.col("male") + F.col("female") - F.col("total")).cast("decimal(22,4)"))


def unit_slips(totals_obs: DataFrame, factor: int = SLIP_FACTOR, least_figures: int = LEAST_FIGURES) -> DataFrame:
    """Figures at least ``factor`` times their series' median, or at most that part
    of it: likely published in another unit.  Series with fewer than
    ``least_figures`` different figures are left out.

    Columns: the series, year, value, series_median, ratio (value / median).
    """
    figures = named_figures(totals_obs.where("value > 0")).select(*AREA_SERIES, "year", "value").distinct()
    series = Window.partitionBy(*AREA_SERIES)
    value = F.col("value").cast("double")
    return (figures.withColumns({"series_median": F.median("value").over(series), "figures": F.count("*").over(series)})
            .where((F.col("figures") >= least_figures) & ((value >= factor * F.col("series_median")) | (factor * value <= F.col("series_median"))))
            .withColumn("ratio", value / F.col("series_median")).drop("figures"))


def figure_revisions(obs: DataFrame) -> DataFrame:
    """Every version of every published record, with the source years it was valid for.

    A version is value, reliability and footnotes, unchanged from ``valid_from``
    until ``valid_to``, when the next one replaced it; the current version has
    no ``valid_to``.  Of several contents with one source year the greatest counts.
    Filter on both columns to see the figures as of an earlier year.
    """
    published = obs.groupBy(*RECORD, "source_year").agg(F.max(F.struct("value", "reliability", "footnotes")).alias("content"))
    record = Window.partitionBy(*RECORD).orderBy(F.col("source_year").asc_nulls_first())  # one row a source year
    versions = published.withColumn("before", F.lag("content").over(record)).where(~F.col("content").eqNullSafe(F.col("before")))
    return versions.select(*RECORD, "content.*", F.col("source_year").alias("valid_from"), F.lead("source_year").over(record).alias("valid_to"))
