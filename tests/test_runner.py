"""Running resolved report requests end to end."""

import csv
import glob

import fixtures
import pytest

from censusflow.plans.dispatch import resolve_requests
from censusflow.plans.runner import RunSettings, run_report, run_resolved


@pytest.fixture
def settings(scratch):
    both = f"{scratch}/both.csv"
    with open(both, "w", encoding="utf-8") as fh:
        fh.write(fixtures.TOTALS_CSV)
    return RunSettings(both_path=both, both_url=f"file://{both}", output_path=f"{scratch}/output")


def read_report(folder):
    (part,) = glob.glob(f"{folder}/part-*.csv")
    with open(part, encoding="utf-8", newline="") as fh:
        return list(csv.reader(fh))


def test_run_report_from_path_to_csv(spark, settings):
    run_report(spark, settings, "population", "path", "csv")
    assert read_report(f"{settings.output_path}/population") == [
        ["country", "inhabitants"], ["Alba", "3810000"], ["Bora, Republic of", "20000"], ["Dora", "2000000"]]


def test_run_report_from_url_replaces_earlier_output_when_asked(spark, settings):
    run_report(spark, settings, "countMillionCities", "path", "csv")
    with pytest.raises(Exception):
        run_report(spark, settings, "countMillionCities", "url", "csv")
    settings.replace_csv = True
    run_report(spark, settings, "countMillionCities", "url", "csv")
    assert read_report(f"{settings.output_path}/countMillionCities") == [["country", "count"], ["Alba", "2"], ["Dora", "0"]]


def test_run_resolved_request(spark, settings):
    req = spark.createDataFrame([(1, ["job=top5Cities", "save_to=csv"])], "request_id bigint, args array<string>")
    (row,) = resolve_requests(req).collect()
    run_resolved(spark, settings, row)
    got = read_report(f"{settings.output_path}/top5Cities")
    assert got[0] == ["country", "city", "total_value"] and len(got) == 1 + len(fixtures.LARGEST_CITIES)


def test_failed_request_does_not_run(spark, settings):
    req = spark.createDataFrame([(2, ["job=nope"])], "request_id bigint, args array<string>")
    (row,) = resolve_requests(req).collect()
    with pytest.raises(ValueError):
        run_resolved(spark, settings, row)
