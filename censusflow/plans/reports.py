"""The six country reports.

Each report takes typed observations (see ``censusflow.sources``) and
returns a DataFrame; none reads or writes anything itself.  Totals reports
take the both-sexes table, the by-sex reports the table split by sex.

The definitions are deliberately literal, and several look surprising:

* A country's population is the sum over its *listed* cities of each city
  series' newest year -- not a national figure.  Every record of that year
  is added (a census next to an estimate counts twice), and a city listed
  as both ``City proper`` and ``Urban agglomeration`` counts once per type,
  each at its own newest year.
* A blank value is dropped at ingest, so the series falls back to an older
  year; an unreadable value (``n/a``) still wins the newest year and then
  adds nothing.
* Totals are truncated, never rounded.
* The newest year of the by-sex shares is chosen per city series, not per
  sex, so a year reporting only one sex hides the other's older figure.
* Growth ("dynamics") is the mean level over the period against the
  series' first value, see ``operators.growth_totals``; the ranking comes
  before the direction guard.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from censusflow.functions import percent_change, round2, share, truncate
from censusflow.operators import (
    count_at_least,
    extremes,
    group_totals,
    growth_ratios,
    growth_totals,
    latest_year_totals,
    pivot_by_label,
    sorted_small,
    top_k_per_group,
    within_period,
)
from censusflow.schema import DEFAULT_PERIOD_END, DEFAULT_PERIOD_START, MILLION, TOP_K


def city_totals(totals_obs: DataFrame) -> DataFrame:
    """Per (country, city): the exact sum of the city's newest-year rows over
    all its city types.  Columns: country, city, total_value decimal."""
    return group_totals(latest_year_totals(totals_obs), ["country", "city"], name="total_value")


def country_totals(totals_obs: DataFrame) -> DataFrame:
    """Inhabitants per country, truncated; countries with no number dropped.

    Columns: country, inhabitants bigint; ordered by country.
    """
    totals = group_totals(latest_year_totals(totals_obs), ["country"], name="inhabitants")
    out = totals.select("country", truncate("inhabitants").alias("inhabitants")).where(F.col("inhabitants").isNotNull())
    return sorted_small(out, ["country"])


def large_city_counts(totals_obs: DataFrame, threshold: int = MILLION) -> DataFrame:
    """Per country, the number of named cities whose untruncated newest
    total is at least ``threshold``.  Countries without one are absent; a
    country whose only large city has no name shows 0.

    Columns: country, count bigint; ordered by country.
    """
    counts = count_at_least(city_totals(totals_obs), "total_value", threshold, ["country"], "city")
    return sorted_small(counts, ["country"])


def largest_cities(totals_obs: DataFrame, k: int = TOP_K) -> DataFrame:
    """Per country, the ``k`` cities with the largest truncated newest total
    (ties by city name), listed in name order.

    Columns: country, city, total_value bigint; ordered by country, city.
    """
    totals = city_totals(totals_obs)
    totals = (totals.select("country", "city", truncate("total_value").alias("total_value"))
              .where(F.col("total_value").isNotNull()))
    top = top_k_per_group(totals, ["country"], "total_value", k, tie_breaker=["city"])
    return sorted_small(top, ["country", "city"])


def totals_by_sex(sex_obs: DataFrame) -> DataFrame:
    """Per country, the truncated newest-year totals of ``Male`` and
    ``Female`` rows (exact labels; other labels add 0).

    Columns: country, male bigint, female bigint.
    """
    per_sex = group_totals(latest_year_totals(sex_obs, extra=["sex"]), ["country", "sex"], name="inhabitants")
    per_sex = (per_sex.select("country", "sex", truncate("inhabitants").alias("inhabitants"))
               .where(F.col("inhabitants").isNotNull()))
    return pivot_by_label(per_sex, ["country"], {"": F.col("inhabitants")})


def sex_shares(sex_obs: DataFrame) -> DataFrame:
    """Per country, the male and female shares of the newest total, each
    rounded to two places on its own (they may add up to 1.01); NULL shares
    when both totals are 0.

    Columns: country, male double, female double; ordered by country.
    """
    t = totals_by_sex(sex_obs)
    both = F.col("male") + F.col("female")
    out = t.select("country", round2(share("male", both)).alias("male"), round2(share("female", both)).alias("female"))
    return sorted_small(out, ["country"])


def country_growth(sex_obs: DataFrame, start: int = DEFAULT_PERIOD_START,
                   end: int = DEFAULT_PERIOD_END) -> DataFrame:
    """Growth ratios per country over [start, end]: dynamics,
    dynamics_male, dynamics_female (see ``operators.growth_ratios``)."""
    return growth_ratios(growth_totals(within_period(sex_obs, start, end)))


def _dynamics_report(sex_obs: DataFrame, start: int, end: int, k: int, highest: bool) -> DataFrame:
    known = country_growth(sex_obs, start, end).where(F.col("dynamics").isNotNull())
    ranked = extremes(known, "dynamics", k, highest, tie_breaker=["country"])
    guard = F.col("dynamics") >= 1 if highest else F.col("dynamics") <= 1
    return ranked.where(guard).select("country", *growth_percents())


def growth_percents() -> list[Column]:
    """The growth ratios as signed percent changes with two places."""
    return [round2(percent_change(f"dynamics{of}")).alias(f"percents{name}")
            for of, name in [("", "_both"), ("_male", "_male"), ("_female", "_female")]]


def fastest_growing(sex_obs: DataFrame, start: int = DEFAULT_PERIOD_START,
                    end: int = DEFAULT_PERIOD_END, k: int = TOP_K) -> DataFrame:
    """The ``k`` countries with the highest growth ratio over the period,
    keeping those at 1 or above; ties by country.  A country without a ratio
    has no rank.

    Columns: country, percents_both, percents_male, percents_female (signed
    percent change, two places); in rank order.
    """
    return _dynamics_report(sex_obs, start, end, k, highest=True)


def fastest_declining(sex_obs: DataFrame, start: int = DEFAULT_PERIOD_START,
                      end: int = DEFAULT_PERIOD_END, k: int = TOP_K) -> DataFrame:
    """The ``k`` countries with the lowest growth ratio, keeping those at 1
    or below.  A country without a ratio has no rank.  Same columns as ``fastest_growing``; in rank order.
    """
    return _dynamics_report(sex_obs, start, end, k, highest=False)


# Job names as run requests spell them, mapped to the report functions.
REPORTS = {
    "population": country_totals,
    "countMillionCities": large_city_counts,
    "top5Cities": largest_cities,
    "ratioPopulation": sex_shares,
    "top5BestDynamics": fastest_growing,
    "top5WorstDynamics": fastest_declining,
}

# Which input each report reads: the both-sexes totals or the by-sex table.
REPORT_INPUT = {
    "population": "totals",
    "countMillionCities": "totals",
    "top5Cities": "totals",
    "ratioPopulation": "by_sex",
    "top5BestDynamics": "by_sex",
    "top5WorstDynamics": "by_sex",
}
