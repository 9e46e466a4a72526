"""Jobs over a lake folder that holds the standard census tables.

A lake folder holds one Parquet table per name below.  Each job takes the
session and the folder and returns a DataFrame; the caller decides whether
to collect it, write it with a sink, or chain it further.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from censusflow import operators as ops
from censusflow.plans import city_comparisons, city_figures, city_growth, delivery_checks, footnotes, live_reports, published_figures, release_reports, reports
from censusflow.plans.dispatch import resolve_requests
from censusflow.plans.ingest import ingest_lines, read_ingested
from censusflow.plans.requested_growth import requested_growth
from censusflow.plans.validation import validate_census_files
from censusflow.schema import DEFAULT_PERIOD_END, DEFAULT_PERIOD_START, FEMALE, MALE
from censusflow.session import report_dir, staging_dir
from censusflow.sinks import publish_csv, read_published_csv, write_csv
from censusflow.sources.census_lines import census_observations
from censusflow.sources.lake import read_observations
from censusflow.sources.releases import Releases
from censusflow.streaming.kept_results import follow_lines

# Table names inside a lake folder.
TOTALS_TABLE = "city_population"
BY_SEX_TABLE = "city_population_sex"
DELIVERIES_TABLE = "census_files"
RELEASES_TABLE = "census_releases"
REQUESTS_TABLE = "run_requests"
FOOTNOTES_TABLE = "value_footnotes"

# Parts of a delivered file's name that tell what it counts.
BOTH_SEXES_FILES = "_both_"
BY_SEX_FILES = "_fm_"


def table_path(lake_dir: str, table: str) -> str:
    """The Parquet path of ``table`` inside ``lake_dir``."""
    return f"{lake_dir.rstrip('/')}/{table}.parquet"


def totals_observations(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Typed both-sexes observations of the lake."""
    return read_observations(spark, table_path(lake_dir, TOTALS_TABLE))


def by_sex_observations(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Typed by-sex observations of the lake."""
    return read_observations(spark, table_path(lake_dir, BY_SEX_TABLE))


# --- the six reports -------------------------------------------------------

def country_totals(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Inhabitants per country (see ``reports.country_totals``)."""
    return reports.country_totals(totals_observations(spark, lake_dir))


def large_city_counts(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Cities of a million or more per country (see ``reports.large_city_counts``)."""
    return reports.large_city_counts(totals_observations(spark, lake_dir))


def largest_cities(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Each country's five largest cities (see ``reports.largest_cities``)."""
    return reports.largest_cities(totals_observations(spark, lake_dir))


def sex_shares(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Male and female shares per country (see ``reports.sex_shares``)."""
    return reports.sex_shares(by_sex_observations(spark, lake_dir))


def fastest_growing(spark: SparkSession, lake_dir: str, start: int = DEFAULT_PERIOD_START,
                    end: int = DEFAULT_PERIOD_END) -> DataFrame:
    """The five fastest-growing countries over a period (see ``reports.fastest_growing``)."""
    return reports.fastest_growing(by_sex_observations(spark, lake_dir), start, end)


def fastest_declining(spark: SparkSession, lake_dir: str, start: int = DEFAULT_PERIOD_START,
                      end: int = DEFAULT_PERIOD_END) -> DataFrame:
    """The five fastest-declining countries over a period (see ``reports.fastest_declining``)."""
    return reports.fastest_declining(by_sex_observations(spark, lake_dir), start, end)


# --- the building blocks, each on its own ----------------------------------

def normalize_observations(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Typed, de-duplicated both-sexes observations."""
    return totals_observations(spark, lake_dir)


def period_filter(spark: SparkSession, lake_dir: str) -> DataFrame:
    """By-sex observations of the default period, narrowed to what the
    growth reports read."""
    obs = ops.within_period(by_sex_observations(spark, lake_dir), DEFAULT_PERIOD_START, DEFAULT_PERIOD_END)
    return obs.select("country", "city", "city_type", "sex", "year", "source_year", "value")


def latest_snapshot(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Newest-year rows of every both-sexes city series."""
    return ops.latest_snapshot(totals_observations(spark, lake_dir)).select(
        "country", "city", "city_type", "year", "source_year", "record_type", "value")


def city_totals(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Exact newest total per (country, city) over all city types."""
    return reports.city_totals(totals_observations(spark, lake_dir))


def totals_by_sex(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Truncated newest male and female totals per country."""
    return reports.totals_by_sex(by_sex_observations(spark, lake_dir))


def series_baseline(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Baseline and running values of every by-sex row in the default period."""
    obs = ops.within_period(by_sex_observations(spark, lake_dir), DEFAULT_PERIOD_START, DEFAULT_PERIOD_END)
    return ops.series_baseline(obs)


def growth_ratios(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Growth ratios of every country over the default period, unranked."""
    return reports.country_growth(by_sex_observations(spark, lake_dir))


# --- deliveries and requests ----------------------------------------------

def census_file_validation(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Pre-ingest check of every delivered file in the line table."""
    return validate_census_files(spark.read.parquet(table_path(lake_dir, DELIVERIES_TABLE)))


def ingest_census_csv(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Ingest every delivered file into staged observation tables (totals,
    by sex, rejected files) and return the observation rows written."""
    lines = spark.read.parquet(table_path(lake_dir, DELIVERIES_TABLE)).select("file_name", "line_no", "line")
    paths = ingest_lines(lines, staging_dir(spark, "ingest"))
    return read_ingested(spark, paths)


def delivered_observations(spark: SparkSession, lake_dir: str, *named: str) -> DataFrame:
    """Typed observations of the delivered files whose name has one of these parts; of all without any."""
    lines = spark.read.parquet(table_path(lake_dir, DELIVERIES_TABLE)).select("file_name", "line_no", "line")
    if named:
        lines = lines.where(F.col("file_name").rlike("|".join(named)))
    return census_observations(lines)


def country_yearly_totals(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Inhabitants per country for every year, gaps between a city's figures filled."""
    return city_figures.country_yearly_totals(delivered_observations(spark, lake_dir, BOTH_SEXES_FILES))


def urban_concentration(spark: SparkSession, lake_dir: str) -> DataFrame:
    """How far each country's delivered city dwellers live in its largest city, by year."""
    return city_comparisons.urban_concentration(delivered_observations(spark, lake_dir, BOTH_SEXES_FILES))


def size_class_moves(spark: SparkSession, lake_dir: str) -> DataFrame:
    """How many delivered cities moved between size classes in each decade."""
    return city_comparisons.size_class_moves(delivered_observations(spark, lake_dir, BOTH_SEXES_FILES))


def estimate_accuracy(spark: SparkSession, lake_dir: str) -> DataFrame:
    """How far each country's delivered estimates are from the census of the same year."""
    return city_comparisons.estimate_accuracy(delivered_observations(spark, lake_dir, BOTH_SEXES_FILES))


def reporting_gaps(spark: SparkSession, lake_dir: str) -> DataFrame:
    """The years that delivered cities left out."""
    return city_growth.reporting_gaps(delivered_observations(spark, lake_dir, BOTH_SEXES_FILES))


def next_million_cities(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Delivered cities that will reach a million inhabitants, and when."""
    return city_growth.next_million_cities(delivered_observations(spark, lake_dir, BOTH_SEXES_FILES))


def city_forecasts(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Delivered cities' head counts for the five years to come, with a test of the forecasts."""
    return city_growth.city_forecasts(delivered_observations(spark, lake_dir, BOTH_SEXES_FILES))


def last_digit_check(spark: SparkSession, lake_dir: str) -> DataFrame:
    """How evenly the last digits of each country's delivered figures are spread."""
    return delivery_checks.last_digits(delivered_observations(spark, lake_dir))


def footnote_check(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Whether the footnotes that delivered figures cite are explained, by the files and by the register."""
    lines = spark.read.parquet(table_path(lake_dir, DELIVERIES_TABLE)).select("file_name", "line_no", "line")
    return delivery_checks.footnote_check(lines, spark.read.parquet(table_path(lake_dir, FOOTNOTES_TABLE)))


def unreadable_fields(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Delivered years and head counts that can't be read as numbers."""
    return delivery_checks.unreadable_fields(spark.read.parquet(table_path(lake_dir, DELIVERIES_TABLE)).select("file_name", "line_no", "line"))


def unit_slip_check(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Delivered head counts that are likely in the wrong unit."""
    return city_figures.unit_slips(delivered_observations(spark, lake_dir, BOTH_SEXES_FILES))


def sex_sum_reconciliation(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Delivered male and female counts against the delivered totals, by city and year."""
    obs = delivered_observations(spark, lake_dir, BOTH_SEXES_FILES, BY_SEX_FILES)
    name = F.col("file_name")
    return city_figures.sex_sum_reconciliation(obs, name.contains(BOTH_SEXES_FILES), name.contains(BY_SEX_FILES))


def figure_revisions(spark: SparkSession, lake_dir: str) -> DataFrame:
    """The history of every delivered figure as later publications corrected it."""
    return city_figures.figure_revisions(delivered_observations(spark, lake_dir))


def requested_growth_reports(spark: SparkSession, lake_dir: str) -> DataFrame:
    """The growth ranking of every valid request, from the delivered by-sex files.

    Only rows labelled Male or Female count."""
    obs = delivered_observations(spark, lake_dir, BY_SEX_FILES).where(F.col("sex").isin(MALE, FEMALE))
    return requested_growth(run_request_dispatch(spark, lake_dir), obs)


def delivered_country_totals(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Inhabitants per country, computed from the delivered both-sexes files and
    saved as one sorted CSV file with a header, which replaces the previous run's
    and is read back.

    Every delivered line counts: a repeated line is added again."""
    report = reports.country_totals(delivered_observations(spark, lake_dir, BOTH_SEXES_FILES))
    folder = report_dir(spark, "delivered-country-totals")
    publish_csv(report, folder, order_by=["country"])
    return read_published_csv(spark, folder, "country string, inhabitants bigint")


def figures_as_of_request(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Each valid request's country totals as published by the end of its period."""
    obs = delivered_observations(spark, lake_dir, BOTH_SEXES_FILES)
    return published_figures.figures_as_of_request(run_request_dispatch(spark, lake_dir), obs)


def world_city_ranks(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Every delivered city's rank in the world in each year it was counted."""
    return published_figures.world_city_ranks(delivered_observations(spark, lake_dir, BOTH_SEXES_FILES))


def releases(spark: SparkSession, lake_dir: str) -> Releases:
    """The published files' releases, parsed."""
    return Releases(spark.read.parquet(table_path(lake_dir, RELEASES_TABLE)))


def delivery_changes(spark: SparkSession, lake_dir: str) -> DataFrame:
    """What each release changed since the one before.

    Releases passed over for a missing column are published as a report of their
    own, ``passed-over-releases``."""
    found = releases(spark, lake_dir)
    passed_over = found.passed_over().withColumn("missing_columns", F.array_join("missing_columns", "; "))
    publish_csv(passed_over, report_dir(spark, "passed-over-releases"), order_by=["file_name", "release_no"])
    return release_reports.release_changes(found)


def misspelled_cities(spark: SparkSession, lake_dir: str) -> DataFrame:
    """City names one typing slip away from another one, in the newest releases."""
    return release_reports.misspelled_cities(releases(spark, lake_dir).newest())


def growth_breaks(spark: SparkSession, lake_dir: str) -> DataFrame:
    """When cities began to grow at another pace, by the newest releases."""
    return release_reports.growth_breaks(releases(spark, lake_dir).newest())


def growth_contributions(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Each city's part in its country's urban growth, by the newest releases."""
    return city_growth.growth_contributions(releases(spark, lake_dir).newest())


def suburban_growth(spark: SparkSession, lake_dir: str) -> DataFrame:
    """How many people live in each city's suburbs, by the newest releases."""
    return city_growth.suburban_growth(releases(spark, lake_dir).newest())


def provisional_accuracy(spark: SparkSession, lake_dir: str) -> DataFrame:
    """How far provisional figures were off the final ones that later releases gave."""
    return release_reports.provisional_accuracy(releases(spark, lake_dir))


def live_country_totals(spark: SparkSession, lake_dir: str, state_dir: str | None = None) -> DataFrame:
    """Inhabitants per country by each file's newest release, from a stream of the releases' lines.

    Give a ``state_dir`` of your own to go on from the previous call: only rows
    that have arrived since are then read."""
    kept = live_reports.kept_release_totals(state_dir or staging_dir(spark, "live-totals"))
    follow_lines(spark, table_path(lake_dir, RELEASES_TABLE), live_reports.RELEASED_LINES, kept).awaitTermination()
    return live_reports.live_country_totals(spark, kept)


def city_size_quantiles(spark: SparkSession, lake_dir: str, state_dir: str | None = None) -> DataFrame:
    """Quantiles of delivered city sizes per year, from a stream of the deliveries' lines.

    ``state_dir`` is as for ``live_country_totals``."""
    kept = live_reports.kept_city_sizes(state_dir or staging_dir(spark, "city-sizes"), BOTH_SEXES_FILES)
    follow_lines(spark, table_path(lake_dir, DELIVERIES_TABLE), live_reports.DELIVERED_LINES, kept).awaitTermination()
    return live_reports.city_size_quantiles(spark, kept)


def run_request_dispatch(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Resolved report runs for every run request."""
    return resolve_requests(spark.read.parquet(table_path(lake_dir, REQUESTS_TABLE)))


def observation_footnotes(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Footnote numbers and texts of every both-sexes observation."""
    notes = spark.read.parquet(table_path(lake_dir, FOOTNOTES_TABLE))
    return footnotes.observation_footnotes(totals_observations(spark, lake_dir), notes)


def city_spellings(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Both-sexes cities spelled more than one way within a country."""
    return ops.city_spellings(totals_observations(spark, lake_dir))


def country_totals_merged_spellings(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Inhabitants per country with each city's spellings merged into one."""
    obs = read_observations(spark, table_path(lake_dir, TOTALS_TABLE), merge_spellings=True)
    return reports.country_totals(obs)


def country_totals_via_csv(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Inhabitants per country written as a single sorted CSV file under the
    checkpoint folder and read back with the report's types."""
    folder = staging_dir(spark, "csv-report")
    write_csv(reports.country_totals(totals_observations(spark, lake_dir)), folder, order_by=["country"],
              single_file=True)
    return (spark.read.schema("country string, inhabitants bigint").option("header", True)
            .option("escape", '"').csv(folder))


def flagship(spark: SparkSession, lake_dir: str) -> DataFrame:
    """The headline report: inhabitants per country."""
    return country_totals(spark, lake_dir).select("country", F.col("inhabitants"))
