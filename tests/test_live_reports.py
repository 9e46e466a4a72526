"""Reports kept current by a stream of lines, against plain Python over all lines at once.

All lines of the hand-made releases are made up for the tests."""

from collections import defaultdict
from decimal import Decimal

import brute
import pytest
from test_releases import together

from censusflow.plans import lake_jobs, live_reports

HEADER = ",".join(brute.REQUIRED)


def row(country, city, year, value):
    return f"{country},{year},Total,Both Sexes,{city},City proper,Census,Final,2012,{value},"


def totals(lines):
    """Country totals by the newest complete release of each file."""
    lines = together(((name, release), number, line) for name, release, number, line in lines)
    newest = {}
    for (name, release), verdict in brute.validate(lines).items():
        if not verdict[0]:
            newest[name] = max(release, newest.get(name, release))
    series = defaultdict(lambda: defaultdict(list))
    for ((name, release), _), values in brute.ingest(lines).items():
        if newest.get(name) == release:
            record = dict(zip(brute.NAMES, values))
            year = -(10**9) if record["year"] is None else record["year"]
            series[record["country"], record["city"], record["city_type"]][year].append(record["value"])
    found = defaultdict(list)
    for (country, *_), years in series.items():
        found[country] += [v for v in years[max(years)] if v is not None]
    return {country: int(sum(values)) for country, values in found.items() if values}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_totals_of_newest_releases(spark, data_root, folder):
    lines = [(r.file_name, r.release_no, r.line_no, r.line) for r in spark.read.parquet(f"{data_root}/{folder}/census_releases.parquet").collect()]
    got = [tuple(r) for r in lake_jobs.live_country_totals(spark, f"{data_root}/{folder}").collect()]
    assert len(got) == len(dict(got)) and dict(got) == totals(lines)


def test_totals_are_current_after_every_batch(spark, scratch):
    """Releases arrive late, in parts, incomplete and without rows; each call goes on from the one before."""
    first = [("a", 1, n, line) for n, line in enumerate([HEADER, row("Alba", "Ash", 2010, 100), row("Alba", '"Old\nTown"', 2010, "20.5")], 1)]
    third = [("a", 3, n, line) for n, line in enumerate([HEADER, row("Alba", "Ash", 2010, 90), row("Bora", "Elm", 2011, 7), row("Bora", "Elm", 2011, 7)], 1)]
    second = [("a", 2, n, line) for n, line in enumerate([HEADER, row("Alba", "Ash", 2010, 5000)], 1)]
    other = [("b", 1, 1, HEADER), ("b", 1, 2, row("Alba", "Ash", 2012, "n/a")), ("b", 1, 3, row("", "Oak", 2012, 3))]
    headless = [("a", 4, 1, "Year,Value"), ("a", 4, 2, "2010,8")]
    empty = [("a", 5, 1, HEADER)]
    path, seen = f"{scratch}/census_releases.parquet", []
    for wave in (first[:2], first[2:], third[2:], third[:2], second, other, headless, empty):
        physical = [(name, release, 10 * number + n, part) if number > 1 else (name, release, number, part)
                    for name, release, number, line in wave for n, part in enumerate(line.split("\n"))]
        seen += physical
        spark.createDataFrame(physical, live_reports.RELEASED_LINES).coalesce(1).write.mode("append").parquet(path)
        got = lake_jobs.live_country_totals(spark, scratch, f"{scratch}/state").collect()
        assert {r.country: r.inhabitants for r in got} == totals(seen)
    assert totals(seen) == {None: 3}


def test_a_replayed_batch_replaces_its_first_attempt(spark, scratch):
    kept = live_reports.kept_release_totals(scratch)
    lines = spark.createDataFrame([("a", 1, 1, HEADER), ("a", 1, 2, row("Alba", "Ash", 2010, 100))], live_reports.RELEASED_LINES)
    for batch in (0, 0, 1):
        kept(lines.where(f"line_no > {batch}") if batch == 0 else lines.limit(0), batch)
        assert [tuple(r) for r in live_reports.live_country_totals(spark, kept).collect()] == [("Alba", 100)]


def check_quantiles(rows, sizes):
    assert {(r.year, r.city_type): r.figures for r in rows} == {key: len(values) for key, values in sizes.items()}
    for r in rows:
        values, found = sizes[r.year, r.city_type], [r[name] for name in live_reports.QUANTILES]
        assert found == sorted(found) and set(found) <= set(values)
        for size, rank in zip(found, live_reports.QUANTILES.values()):
            assert sum(v < size for v in values) <= (rank + 0.01) * len(values)
            assert sum(v <= size for v in values) >= (rank - 0.01) * len(values)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_city_sizes(spark, data_root, folder):
    lines = [(r.file_name, r.line_no, r.line) for r in spark.read.parquet(f"{data_root}/{folder}/census_files.parquet").collect()]
    sizes = defaultdict(list)
    for (name, _), values in brute.ingest(lines).items():
        record = dict(zip(brute.NAMES, values))
        if "_both_" in name and record["year"] is not None and record["value"] is not None:
            sizes[record["year"], record["city_type"]].append(record["value"])
    check_quantiles(lake_jobs.city_size_quantiles(spark, f"{data_root}/{folder}").collect(), sizes)


def test_city_sizes_of_files_added_one_by_one(spark, scratch):
    """Large groups, where sketches leave values out, and files that arrive in turn."""
    sizes = defaultdict(list)
    for file in range(3):
        values = [(i * 7919 + file) % 50_021 + i % 4 * 0.25 for i in range(20_000)]
        sizes[2010, "City proper"] += [Decimal(str(v)) for v in values]
        lines = [(f"x_both_{file}", 1, HEADER)] + [(f"x_both_{file}", i + 2, row("Alba", f"C{i}", 2010, v)) for i, v in enumerate(values)]
        spark.createDataFrame(lines, live_reports.DELIVERED_LINES).coalesce(1).write.mode("append").parquet(f"{scratch}/census_files.parquet")
        check_quantiles(lake_jobs.city_size_quantiles(spark, scratch, f"{scratch}/state").collect(), sizes)
