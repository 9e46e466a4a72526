"""How single cities grow: gaps in what they report, their part in their country's
growth, their suburbs, and where their present pace leads."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from censusflow.operators.snapshot import join_back
from censusflow.plans.city_figures import AREA_SERIES, filled_in, usual_readings, yearly_readings
from censusflow.schema import DEFAULT_PERIOD_END, DEFAULT_PERIOD_START

PACE_YEARS = 10  # how far before the newest reading the present pace is measured
PACE_READINGS = 3
MILLION = 1_000_000
HORIZON = 2050
FORECAST_YEARS = 5
STEADINESS = 0.9  # how much of its pace a city keeps from one year to the next


def reporting_gaps(totals_obs: DataFrame) -> DataFrame:
    """The years for which a city's figures are missing, up to the newest year its country has any for.

    ``reading_after`` is NULL if the city has not reported since.

    Columns: the series, from_year, to_year, reading_before, reading_after.
    """
    readings = yearly_readings(totals_obs)
    series = Window.partitionBy(*AREA_SERIES).orderBy("year")  # one row a year
    spans = readings.withColumns({"next_year": F.lead("year").over(series), "reading_after": F.lead("value").over(series)})
    newest = readings.groupBy("country").agg(F.max("year").alias("newest"))
    until = F.coalesce(F.col("next_year") - 1, F.col("newest"))
    return join_back(spans, newest, ["country"]).where(until > F.col("year")).select(
        *AREA_SERIES, (F.col("year") + 1).alias("from_year"), until.alias("to_year"), F.col("value").alias("reading_before"), "reading_after")


def _usual_figures(obs: DataFrame) -> DataFrame:
    """A figure for every year of each series, outlying readings left out."""
    usual = usual_readings(yearly_readings(obs.where("value > 0")))
    return filled_in(usual.select(*AREA_SERIES, F.inline("readings")))


def growth_contributions(obs: DataFrame, start: int = DEFAULT_PERIOD_START, end: int = DEFAULT_PERIOD_END) -> DataFrame:
    """What each city added to its country's cities of the same type and area from ``start`` to ``end``.

    Columns: the series, change, country_change, share (NULL if the country's change is 0).
    """
    def figure(year: int) -> Column:
        return F.max(F.when(F.col("year") == year, F.col("figure")))

    changes = (_usual_figures(obs).where(F.col("year").isin(start, end)).groupBy(*AREA_SERIES)
               .agg((figure(end) - figure(start)).alias("change")).where("change is not null"))
    group = ["country", "city_type", "area"]
    totals = changes.groupBy(*group).agg(F.sum("change").alias("country_change"))
    return join_back(changes, totals, group).select(
        *AREA_SERIES, "change", "country_change", F.try_divide("change", "country_change").alias("share"))


def suburban_growth(obs: DataFrame) -> DataFrame:
    """How many people live around each city proper but in its agglomeration, year by year.

    Columns: country, city, area, year, city_proper, agglomeration, suburbs, suburb_share.
    """
    def figure(city_type: str) -> Column:
        return F.max(F.when(F.col("city_type") == city_type, F.col("figure")))

    types = ("City proper", "Urban agglomeration")
    sides = _usual_figures(obs.where(F.col("city_type").isin(*types))).groupBy("country", "city", "area", "year").agg(
        figure(types[0]).alias("city_proper"), figure(types[1]).alias("agglomeration"))
    suburbs = F.col("agglomeration") - F.col("city_proper")
    return sides.where("city_proper is not null and agglomeration is not null").withColumns(
        {"suburbs": suburbs, "suburb_share": suburbs / F.col("agglomeration")})


def present_pace(series: DataFrame, *keys: str) -> DataFrame:
    """``(keys, last, pace)`` from rows with ``readings``, an array of (year, value) in order of years.

    ``last`` is the newest reading.  ``pace`` is the yearly change of ln(value) on the
    least-squares line through it and the readings of the ten years before, NULL
    if these are fewer than three."""
    last = F.element_at("readings", -1)
    recent = F.filter("readings", lambda r: r["year"] >= last["year"] - PACE_YEARS)
    points = series.select(*keys, last.alias("last"), F.explode(recent).alias("r"))
    slope = F.regr_slope(F.ln("r.value"), F.col("r.year") - F.col("last.year"))
    return points.groupBy(*keys).agg(F.max("last").alias("last"), F.when(F.count("*") >= PACE_READINGS, slope).alias("pace"))


def next_million_cities(totals_obs: DataFrame) -> DataFrame:
    """Cities below a million that reach it by 2050 if they keep growing at their present pace.

    ``reached_in`` can lie in the past if a city stopped reporting.

    Columns: the series, growth (percent a year), reached_in.
    """
    paces = present_pace(usual_readings(yearly_readings(totals_obs).where("value > 0")), *AREA_SERIES)
    years = F.try_divide(F.ln(MILLION / F.col("last.value")), "pace")
    reached = paces.where((F.col("last.value") < MILLION) & (F.col("pace") > 0) & (years <= HORIZON - F.col("last.year")))
    return reached.select(*AREA_SERIES, (100 * F.expm1("pace")).alias("growth"), (F.col("last.year") + F.ceil(years)).cast("int").alias("reached_in"))


def city_forecasts(totals_obs: DataFrame) -> DataFrame:
    """Each city's expected head count for the five years after its newest reading, and a test of the method.

    A city goes on from its newest usual reading at its present pace, which fades
    from year to year.  For the test, series with four readings or more have
    their newest one forecast from those before; it is then the ``actual`` value and the
    one before it ``previous``.  Series with fewer than three readings have no forecast.

    Columns: the series, year, forecast, actual, previous.
    """
    readings = yearly_readings(totals_obs).where("value > 0")
    newest = Window.partitionBy(*AREA_SERIES).orderBy(F.desc("year"))  # one row a year
    count = F.count("*").over(Window.partitionBy(*AREA_SERIES))
    ranked = readings.withColumns({"back": F.row_number().over(newest), "n": count, "before": F.lead("value").over(newest)})
    ahead = F.sequence(F.col("newest.year") + 1, F.col("newest.year") + FORECAST_YEARS)
    test = _forecasts(ranked.where("n >= 4"), F.array("newest.year"), held_out=1)
    none = F.lit(None).cast("decimal(20,4)")
    return _forecasts(ranked.where("n >= 3"), ahead, held_out=0).withColumns({"actual": none, "previous": none}).unionByName(test)


def _forecasts(ranked: DataFrame, years: Column, held_out: int) -> DataFrame:
    """Forecasts for ``years`` from all but the newest ``held_out`` readings, with the
    newest reading and the one before it."""
    paces = present_pace(usual_readings(ranked.where(F.col("back") > held_out)), *AREA_SERIES)
    newest = ranked.where("back = 1").select(*AREA_SERIES, F.struct("year", "value", "before").alias("newest"))
    ahead = join_back(paces, newest, AREA_SERIES).select("*", F.explode(years).alias("year"))
    faded = STEADINESS * (1 - F.pow(F.lit(STEADINESS), F.col("year") - F.col("last.year"))) / (1 - STEADINESS)
    forecast = F.col("last.value") * F.exp(F.coalesce("pace", F.lit(0.0)) * faded)
    return ahead.select(*AREA_SERIES, "year", forecast.alias("forecast"), F.col("newest.value").alias("actual"), F.col("newest.before").alias("previous"))
