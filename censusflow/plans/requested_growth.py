"""Growth rankings for many run requests at once, each over its own period."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from censusflow.operators.growth import SEX_SERIES, growth_ratios, series_years, totals_of_years
from censusflow.plans.reports import growth_percents
from censusflow.schema import TOP_K

BEST, WORST = "top5BestDynamics", "top5WorstDynamics"
_PERIOD = ("first_year", "last_year")


def requested_growth(runs: DataFrame, sex_obs: DataFrame, k: int = TOP_K) -> DataFrame:
    """The ranking each growth request asks for.

    ``runs`` are resolved requests (see ``plans.dispatch``); others than the two
    growth reports are left out.  Periods that cover the same years of data are
    computed once, so the work depends on the number of years, not of requests,
    and observations are read and summed per year once for all.

    Columns: request_id, country, percents_both, percents_male, percents_female.
    """
    per_year = series_years(sex_obs)
    years = per_year.select("year").distinct()
    asked = runs.where((F.col("status") == "ok") & F.col("job").isin(BEST, WORST))
    asked = (asked.join(years, F.col("year").between(F.col("period_start"), F.col("period_end")))
             .groupBy("request_id", "job").agg(F.min("year").alias("first_year"), F.max("year").alias("last_year")))
    periods = asked.select(*_PERIOD).distinct().join(years, F.col("year").between(*map(F.col, _PERIOD)))
    totals = totals_of_years(per_year.join(periods, "year"), [*_PERIOD, *SEX_SERIES], [*_PERIOD, "country", "sex"])
    ratios = growth_ratios(totals, [*_PERIOD, "country"]).where("dynamics is not null")

    def ranked(job: str, order, kept: str) -> DataFrame:
        place = F.row_number().over(Window.partitionBy(*_PERIOD).orderBy(order, "country"))
        return ratios.withColumn("place", place).where(F.col("place") <= k).where(kept).withColumn("job", F.lit(job))

    listed = ranked(BEST, F.desc("dynamics"), "dynamics >= 1").unionByName(ranked(WORST, F.asc("dynamics"), "dynamics <= 1"))
    return asked.join(listed, [*_PERIOD, "job"]).select("request_id", "country", *growth_percents())
