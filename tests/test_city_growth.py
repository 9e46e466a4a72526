"""Reports on the growth of cities and the accuracy of provisional figures, against plain Python over the same lines."""

import math
from collections import defaultdict
from decimal import Decimal
from statistics import mean, median

import brute
import numpy as np
import pytest
from test_releases import FOLDERS, NAMES, newest, readings_of, released  # the last one is a fixture

from censusflow.plans import city_growth, lake_jobs
from censusflow.schema import OBSERVATION_TYPES


@pytest.fixture(scope="module", params=FOLDERS)
def delivered(spark, data_root, request):
    """Folder, and the readings of each series in its both-sexes files."""
    folder = f"{data_root}/{request.param}"
    lines = [(r.file_name, r.line_no, r.line) for r in spark.read.parquet(f"{folder}/census_files.parquet").collect() if "_both_" in r.file_name]
    return folder, readings_of(dict(zip(NAMES, values)) for values in brute.ingest(lines).values())


def usual(found):
    """A series' readings above 0 in order, without those far from the median."""
    found = {year: float(value) for year, value in found.items() if value > 0}
    return [(y, v) for y, v in sorted(found.items()) if 0.2 * median(found.values()) < v < 5 * median(found.values())]


def figures(released):
    """The usual figures of every series in the newest releases, gaps filled."""
    rows = [r for r in newest(released) if r["value"] is not None and r["value"] > 0]
    out = {}
    for name, found in readings_of(rows).items():
        years, values = zip(*usual(found))
        out[name] = dict(zip(range(years[0], years[-1] + 1), np.interp(range(years[0], years[-1] + 1), years, values)))
    return out


def same(rows, want, keys):
    got = {tuple(r)[:keys]: tuple(r)[keys:] for r in rows}
    assert want and len(got) == len(rows) and got.keys() == want.keys()
    for key, values in want.items():
        assert got[key] == pytest.approx(values, rel=1e-9, abs=1e-9), key


def test_gaps(spark, delivered):
    folder, series = delivered
    newest_year = defaultdict(int)
    for (country, *_), found in series.items():
        newest_year[country] = max(newest_year[country], *found)
    want = {}
    for name, found in series.items():
        before, start = None, None
        for year in range(min(found), newest_year[name[0]] + 2):
            if year in found or year > newest_year[name[0]]:
                if start:
                    want[*name, start] = (year - 1, found[before], found.get(year))
                before, start = year, None
            else:
                start = start or year
    rows = {tuple(r)[:5]: tuple(r)[5:] for r in lake_jobs.reporting_gaps(spark, folder).collect()}
    assert rows == want and want


def test_next_million(spark, delivered):
    folder, series = delivered
    want = {}
    for name, found in series.items():
        readings = usual(found) if any(v > 0 for v in found.values()) else []
        recent = [(y, v) for y, v in readings if y >= readings[-1][0] - 10]
        if len(recent) < 3 or recent[-1][1] >= 1e6:
            continue
        last, value = recent[-1]
        pace = np.polyfit([y - last for y, _ in recent], [math.log(v) for _, v in recent], 1)[0]
        reached = next((year for year in range(last, 2051) if value * math.exp(pace * (year - last)) >= 1e6), None)
        if reached:
            want[name] = (100 * math.expm1(pace), reached)
    same(lake_jobs.next_million_cities(spark, folder).collect(), want, 4)


def test_forecasts_beat_the_last_figure(spark, delivered):
    folder, series = delivered
    rows = {tuple(r)[:5]: tuple(r)[5:] for r in lake_jobs.city_forecasts(spark, folder).collect()}
    known, ahead = {}, set()
    for name, found in series.items():
        years = sorted(y for y, v in found.items() if v > 0)
        if len(years) >= 3:
            ahead |= {(*name, years[-1] + step) for step in range(1, 6)}
        if len(years) >= 4:
            known[*name, years[-1]] = (found[years[-1]], found[years[-2]])
    assert rows.keys() == ahead | known.keys() and known
    assert all(forecast > 0 and (actual, previous) == known.get(key, (None, None)) for key, (forecast, actual, previous) in rows.items())
    errors = [[abs(float(guess - float(actual))) / float(actual) for guess, (actual, _) in zip(guesses, known.values())]
              for guesses in ([rows[key][0] for key in known], [float(previous) for _, previous in known.values()])]
    assert median(errors[0]) < median(errors[1])


def record(city, year, value):
    return ("Alba", year, "Total", "Both Sexes", city, "City proper", "Census", None, year, Decimal(value), None)


def test_forecast_by_hand(spark):
    """A made-up city that doubles each year goes on a little slower; its newest figure doesn't change its own test."""
    def forecasts(newest_value):
        rows = [record("Ash", 2000 + n, 1000 * 2**n) for n in range(3)] + [record("Ash", 2003, newest_value), record("Oak", 2000, 5), record("Oak", 2001, 6)]
        return {r["year"]: r["forecast"] for r in city_growth.city_forecasts(spark.createDataFrame(rows, ", ".join(f"{c} {t}" for c, t in OBSERVATION_TYPES.items()))).collect()}

    usual_growth, other = forecasts(8000), forecasts(5000)
    assert usual_growth[2003] == other[2003] == pytest.approx(4000 * 2**0.9)
    assert usual_growth[2005] == pytest.approx(8000 * 2 ** (0.9 + 0.81)) and sorted(usual_growth) == list(range(2003, 2009))


def test_contributions(spark, released):
    changes = {name: years[2017] - years[2010] for name, years in figures(released).items() if 2010 in years and 2017 in years}
    totals = defaultdict(float)
    for (country, _, kind, area), change in changes.items():
        totals[country, kind, area] += change
    want = {name: (change, totals[name[0], name[2], name[3]]) for name, change in changes.items()}
    want = {name: (change, total, change / total if total else None) for name, (change, total) in want.items()}
    same(lake_jobs.growth_contributions(spark, released[0]).collect(), want, 4)


def test_suburbs(spark, released):
    found, want = figures(released), {}
    for (country, city, kind, area), years in found.items():
        if kind == "City proper":
            for year, around in found.get((country, city, "Urban agglomeration", area), {}).items():
                if year in years:
                    want[country, city, area, year] = (years[year], around, around - years[year], (around - years[year]) / around)
    same(lake_jobs.suburban_growth(spark, released[0]).collect(), want, 4)


def test_provisional_figures(spark, released):
    folder, order, found, _ = released
    order_of = lambda content: (content[0] is not None, content[0] or 0, content[1] is not None, content[1] or "")
    errors = defaultdict(list)
    for keys in order.values():
        history = defaultdict(list)
        for key in keys:
            contents = {}
            for r in found[key]:
                name = tuple(r[c] for c in NAMES if c not in ("value", "reliability", "footnotes"))
                content = (r["value"], r["reliability"])
                contents[name] = max(contents.get(name, content), content, key=order_of)
            for name, content in contents.items():
                history[name].append(content)
        for name, contents in history.items():
            begun = next((i for i, c in enumerate(contents) if c[1] == "Provisional figure"), None)
            final = next((c[0] for c in contents[begun:] if (c[1] or "").startswith("Final figure")), None) if begun is not None else None
            if final and contents[begun][0] and min(final, contents[begun][0]) > 0:
                errors[name[0]].append(100 * float(final - contents[begun][0]) / float(contents[begun][0]))
    want = {(country,): (len(e), sum(x != 0 for x in e), mean(e), mean(map(abs, e))) for country, e in errors.items()}
    same(lake_jobs.provisional_accuracy(spark, folder).collect(), want, 1)
