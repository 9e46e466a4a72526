"""How cities of a country compare: how concentrated its city dwellers are, how cities
move between size classes, and how far estimates are from the census."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from censusflow.plans.city_figures import AREA_SERIES, latest_published, named_figures, yearly_figures

SIZE_CLASSES = (0, 300_000, 500_000, 1_000_000, 5_000_000, 10_000_000)  # lower bounds
DECADE = 10


def urban_concentration(totals_obs: DataFrame) -> DataFrame:
    """How far the city dwellers of a country live in one city, for each year with two cities or more.

    ``largest_share`` is the largest city's part of all.  ``gini`` is 0 if all cities
    are equally large and nears 1 the more one city holds: half the mean difference
    between two cities, relative to the mean.

    Columns: country, city_type, area, year, cities, largest_city, largest_share, gini.
    """
    group = ("country", "city_type", "area", "year")
    figures = yearly_figures(totals_obs).where("figure > 0")
    # In order of size, a city is larger than all before it and smaller than all after it.
    place = F.row_number().over(Window.partitionBy(*group).orderBy("figure"))  # one row a city
    measured = figures.withColumn("place", place).groupBy(*group).agg(
        F.count("*").alias("cities"), F.min(F.struct((-F.col("figure")).alias("rank"), "city", "figure")).alias("largest"),
        F.sum("figure").alias("total"), F.sum(F.col("place") * F.col("figure")).alias("placed"))
    gini = F.greatest((2 * F.col("placed") / F.col("total") - F.col("cities") - 1) / F.col("cities"), F.lit(0.0))
    return measured.where("cities > 1").select(
        *group, "cities", F.col("largest.city").alias("largest_city"), (F.col("largest.figure") / F.col("total")).alias("largest_share"), gini.alias("gini"))


def size_class(figure: Column) -> Column:
    """The lower bound of a figure's size class; a negative figure is in the lowest."""
    return F.greatest(*(F.when(figure >= bound, bound).otherwise(SIZE_CLASSES[0]) for bound in SIZE_CLASSES)).cast("bigint")


def size_class_moves(totals_obs: DataFrame) -> DataFrame:
    """How many cities moved from one size class to another, or stayed, in each decade.

    ``share`` is their part of the cities that began the decade in that class.

    Columns: city_type, area, from_year, from_class, to_class, cities, share.
    """
    # The figure of a year that begins a decade also ends the one before.
    ends = yearly_figures(totals_obs).where(F.col("year") % DECADE == 0).withColumn("from_year", F.explode(F.array("year", F.col("year") - DECADE)))
    begins = F.col("year") == F.col("from_year")
    decades = ends.groupBy(*AREA_SERIES, "from_year").agg(
        F.max(F.when(begins, size_class(F.col("figure")))).alias("from_class"), F.max(F.when(~begins, size_class(F.col("figure")))).alias("to_class"))
    start = ("city_type", "area", "from_year", "from_class")
    moves = decades.where("from_class is not null and to_class is not null").groupBy(*start, "to_class").agg(F.count("*").alias("cities"))
    return moves.withColumn("share", F.col("cities") / F.sum("cities").over(Window.partitionBy(*start)))  # one row a class


def estimate_accuracy(totals_obs: DataFrame) -> DataFrame:
    """How far each country's estimates are from the census of the same city and year, in percent of the census.

    Columns: country, pairs, too_high (how many estimates exceed the census), mean_error, mean_abs_error.
    """
    kind = F.col("record_type")
    pairs = named_figures(totals_obs.where("value > 0")).groupBy(*AREA_SERIES, "year").agg(
        latest_published(kind.startswith("Census")).cast("double").alias("census"),
        latest_published(kind.startswith("Estimate")).cast("double").alias("estimate")).where("census is not null and estimate is not null")
    error = 100 * (F.col("estimate") - F.col("census")) / F.col("census")
    return pairs.groupBy("country").agg(
        F.count("*").alias("pairs"), F.count_if(F.col("estimate") > F.col("census")).alias("too_high"),
        F.avg(error).alias("mean_error"), F.avg(F.abs(error)).alias("mean_abs_error"))
