"""Run one resolved report request: read its input, compute, write.

A request resolved by ``dispatch.resolve_requests`` names a report, a
source (``path`` or ``url``), a sink (``csv`` or ``mongodb``) and a period.
``run_report`` carries it out with the locations in ``RunSettings``: the
totals reports read the both-sexes input, the by-sex reports the input
split by sex; the result goes to ``<output_path>/<job>`` or to the
collection named after the job.  A collection is replaced; an existing CSV
folder is replaced only with ``replace_csv=True`` and is an error otherwise.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from censusflow.plans.reports import REPORT_INPUT, REPORTS
from censusflow.schema import DEFAULT_PERIOD_END, DEFAULT_PERIOD_START
from censusflow.sinks import write_csv, write_mongodb
from censusflow.sources.census_lines import census_observations
from censusflow.sources.csv_files import read_census_files
from censusflow.sources.urls import fetch_lines

# Reports that take a period.
PERIOD_REPORTS = {"top5BestDynamics", "top5WorstDynamics"}

# Sort keys of the reports that have a stated row order.
REPORT_ORDER = {
    "population": ["country"],
    "countMillionCities": ["country"],
    "top5Cities": ["country", "city"],
    "ratioPopulation": ["country"],
}


@dataclass
class RunSettings:
    """Where runs read and write: CSV paths and URLs of the both-sexes and
    by-sex inputs, the CSV output folder, and the MongoDB deployment.

    Files by path and by URL are read by the same rules: columns bound by each
    file's header, footnote trailer cut off, incomplete files skipped."""

    both_path: str | None = None
    fm_path: str | None = None
    both_url: str | None = None
    fm_url: str | None = None
    output_path: str | None = None
    mongodb_uri: str | None = None
    mongodb_database: str = "census_reports"
    replace_csv: bool = False


def load_input(spark: SparkSession, settings: RunSettings, load_from: str, which: str) -> DataFrame:
    """Typed observations of the ``totals`` or ``by_sex`` input."""
    if load_from == "path":
        path = settings.both_path if which == "totals" else settings.fm_path
        return read_census_files(spark, path).drop("file_name", "line_no", "file_path")
    if load_from == "url":
        url = settings.both_url if which == "totals" else settings.fm_url
        urls = spark.createDataFrame([(url,)], "source_url string")
        return census_observations(fetch_lines(urls, tasks=1), key="source_url").drop("source_url", "line_no")
    raise ValueError(f"unknown source {load_from!r}")


def compute_report(obs: DataFrame, job: str, period_start: int = DEFAULT_PERIOD_START,
                   period_end: int = DEFAULT_PERIOD_END) -> DataFrame:
    """The report named ``job`` over ``obs``."""
    if job not in REPORTS:
        raise ValueError(f"unknown report {job!r}")
    if job in PERIOD_REPORTS:
        return REPORTS[job](obs, period_start, period_end)
    return REPORTS[job](obs)


def save_report(report: DataFrame, settings: RunSettings, save_to: str, job: str) -> None:
    """Write a report to the CSV folder or collection named after ``job``."""
    if save_to == "csv":
        write_csv(report, f"{settings.output_path.rstrip('/')}/{job}", order_by=REPORT_ORDER.get(job, ()),
                  single_file=True, mode="overwrite" if settings.replace_csv else "errorifexists")
    elif save_to == "mongodb":
        write_mongodb(report, settings.mongodb_uri, settings.mongodb_database, job, mode="overwrite")
    else:
        raise ValueError(f"unknown sink {save_to!r}")


def run_report(spark: SparkSession, settings: RunSettings, job: str, load_from: str = "path",
               save_to: str = "mongodb", period_start: int = DEFAULT_PERIOD_START,
               period_end: int = DEFAULT_PERIOD_END) -> DataFrame:
    """Read, compute and write one report; returns the report DataFrame."""
    obs = load_input(spark, settings, load_from, REPORT_INPUT[job])
    report = compute_report(obs, job, period_start, period_end)
    save_report(report, settings, save_to, job)
    return report


def run_resolved(spark: SparkSession, settings: RunSettings, request) -> DataFrame:
    """Run a row of ``resolve_requests`` output whose status is ``ok``."""
    if request["status"] != "ok":
        raise ValueError(f"request {request[0]} cannot run: {request['status']}")
    return run_report(spark, settings, request["job"], request["load_from"], request["save_to"],
                      request["period_start"], request["period_end"])


__all__ = ["RunSettings", "compute_report", "load_input", "run_report", "run_resolved", "save_report"]
