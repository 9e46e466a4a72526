"""Reports on releases and on figures over time, against plain Python over the same tables."""

import math
import unicodedata
from collections import defaultdict
from decimal import Decimal
from itertools import combinations
from statistics import median

import brute
import numpy as np
import pytest

from censusflow.plans import lake_jobs
from censusflow.plans.release_reports import stretches
from censusflow.sinks import read_published_csv
from censusflow.session import report_dir
from censusflow.sources.releases import joined_lines

NAMES = brute.NAMES
FOLDERS = ["sf0.01", "odd"]


def together(rows):
    """Physical lines of each file joined while a quote is open."""
    out = []
    for key, lines in brute.files(rows).items():
        first, text = None, None
        for number, line in lines:
            first, text = (number, line) if first is None else (first, f"{text}\n{line}")
            if text.count('"') % 2 == 0:
                out.append((key, first, text))
                first = None
        if first is not None:
            out.append((key, first, text))
    return out


@pytest.fixture(scope="module", params=FOLDERS)
def released(spark, data_root, request):
    """Folder, complete releases by file, and their rows by release."""
    folder = f"{data_root}/{request.param}"
    rows = together(((r.file_name, r.release_no), r.line_no, r.line) for r in spark.read.parquet(f"{folder}/census_releases.parquet").collect())
    found = defaultdict(list)
    for (key, _), values in brute.ingest(rows).items():
        found[key].append(dict(zip(NAMES, values)))
    order, missing = defaultdict(list), {}
    for key, verdict in sorted(brute.validate(rows).items()):
        if verdict[0]:
            missing[key] = verdict[0]
        else:
            order[key[0]].append(key)
    return folder, order, found, missing


def newest(released):
    _, order, found, _ = released
    return [row for keys in order.values() for row in found[keys[-1]]]


def test_quoted_fields_over_several_lines(spark):
    text = ['a,"b', "", 'c ""d"" e', 'f",g', "plain", '"x"', '"y', 'z"', "last"]
    lines = spark.createDataFrame([("f", i + 1, line) for i, line in enumerate(text)], "release string, line_no long, line string").repartition(3)
    want = [(1, "\n".join(text[:4])), (5, "plain"), (6, '"x"'), (7, '"y\nz"'), (9, "last")]
    for block in (1, 2, 3, 100):
        assert sorted((r.line_no, r.line) for r in joined_lines(lines, block_lines=block).collect()) == want


def test_changes_between_releases(spark, released):
    folder, order, found, missing = released
    record = [*NAMES[:7], "source_year"]
    want = {}
    for keys in order.values():
        for before, after in zip(keys, keys[1:]):
            sides = []
            for key in (before, after):
                side = {}
                for row in found[key]:
                    name = tuple(row[c] for c in record)
                    side[name] = max(side.get(name), row["value"], key=lambda v: (v is not None, v or 0))
                sides.append(side)
            for name in sides[0].keys() | sides[1].keys():
                values = [side.get(name) for side in sides]
                change = "added" if name not in sides[0] else "withdrawn" if name not in sides[1] else "corrected" if values[0] != values[1] else None
                if change:
                    want[*after, *name] = (change, *values)
    rows = lake_jobs.delivery_changes(spark, folder).collect()
    assert {tuple(r)[:10]: tuple(r)[10:] for r in rows} == want and len(rows) == len(want) > 0
    saved = read_published_csv(spark, report_dir(spark, "passed-over-releases"), "file_name string, release_no long, missing string").collect()
    assert {(r[0], r[1]): r[2].split("; ") for r in saved} == missing


def merged(name):
    return unicodedata.normalize("NFC", name.strip(" ").lower())


def one_slip(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) < len(b):
        return any(b[:i] + b[i + 1:] == a for i in range(len(b)))
    apart = [i for i in range(len(a)) if a[i] != b[i]]
    return len(apart) == 1 or len(apart) == 2 and apart[1] == apart[0] + 1 and a[apart[0]] == b[apart[1]] and a[apart[1]] == b[apart[0]]


def test_misspelled_cities(spark, released):
    lines = defaultdict(lambda: defaultdict(int))
    for row in newest(released):
        if (row["city"] or "").strip(" "):
            lines[row["country"]][merged(row["city"])] += 1
    want = set()
    for country, names in lines.items():
        for a, b in combinations(sorted(names), 2):
            if abs(len(a) - len(b)) < 2 and one_slip(a, b):
                city, suspect = (a, b) if names[a] >= names[b] else (b, a)
                want.add((country, city, suspect, names[city], names[suspect]))
    rows = lake_jobs.misspelled_cities(spark, released[0]).collect()
    assert set(map(tuple, rows)) == want and len(rows) == len(want) > 0


def test_every_kind_of_slip(spark):
    from censusflow.plans.release_reports import misspelled_cities
    names = ["Alba", "Abla", "Alb", "Albba", "Alga", "lba", "ALBA ", "Xyzw", None, " ", "aa", "a", "Éa", "Éb"]
    rows = [(None if n in ("aa", "a") else "X", n) for n in names]
    found = misspelled_cities(spark.createDataFrame(rows, "country string, city string")).collect()
    known = defaultdict(set)
    for country, name in rows:
        if (name or "").strip():
            known[country].add(merged(name))
    assert {(r[0], *sorted(r[1:3])) for r in found} == {(c, a, b) for c, own in known.items() for a, b in combinations(sorted(own), 2) if one_slip(a, b)}


def readings_of(rows):
    """The latest published value of every series and year with a named city."""
    best = {}
    for row in rows:
        if (row["city"] or "").strip(" ") and row["year"] is not None and row["value"] is not None:
            key = (row["country"], merged(row["city"]), row["city_type"], row["area"], row["year"])
            version = (row["source_year"] is not None, row["source_year"] or 0, row["value"])
            best[key] = max(best.get(key, version), version)
    series = defaultdict(dict)
    for (*name, year), version in best.items():
        series[tuple(name)][year] = version[2]
    return series


def cuts(n):
    """Every way to cut n readings into stretches of three or more, as lists of starts."""
    def from_(start):
        yield [start]
        for nxt in range(start + 3, n - 2):
            for rest in from_(nxt):
                yield [start, *rest]
    return from_(0)


def fitted(years, values):
    line = np.polyfit(years - years[0], np.log(values), 1)
    return line[0], float(((np.polyval(line, years - years[0]) - np.log(values)) ** 2).sum())


def test_stretches_as_by_trying_all_cuts():
    draw = np.random.default_rng(3)
    for n in (3, 5, 6, 9, 13):
        years = np.sort(draw.choice(60, n, replace=False)) + 1960.0
        values = np.exp(np.cumsum(draw.normal(0.1, 0.15, n)) + 10)
        costs = {tuple(cut): sum(fitted(years[a:b], values[a:b])[1] + 0.01 for a, b in zip(cut, [*cut[1:], n])) for cut in cuts(n)}
        assert [at for at, _ in stretches(years, values)] == list(min(costs, key=costs.get))
    assert stretches(np.array([1.0, 2.0]), np.array([5.0, 6.0])) == []


def test_growth_breaks(spark, released):
    want = {}
    for name, found in readings_of(r for r in newest(released) if r["value"] is not None and r["value"] > 0).items():
        middle = float(median(map(float, found.values())))
        usual = [(y, float(v)) for y, v in sorted(found.items()) if middle / 5 < float(v) < 5 * middle]
        if len(usual) < 6:
            continue
        years, values = np.array([y for y, _ in usual], float), np.array([v for _, v in usual])
        parts = stretches(years, values)
        ends = [at for at, _ in parts[1:]] + [len(years)]
        growth = [100 * math.expm1(fitted(years[a:b], values[a:b])[0]) for (a, _), b in zip(parts, ends)]
        for k in range(1, len(parts)):
            want[*name, int(years[parts[k][0]])] = (growth[k - 1], growth[k])
    rows = {tuple(r)[:5]: tuple(r)[5:] for r in lake_jobs.growth_breaks(spark, released[0]).collect()}
    assert rows.keys() == want.keys() and rows
    assert all(np.allclose(rows[k], want[k], atol=1e-6) for k in want)


@pytest.fixture(scope="module", params=FOLDERS)
def delivered(spark, data_root, request):
    folder = f"{data_root}/{request.param}"
    rows = ((r.file_name, r.line_no, r.line) for r in spark.read.parquet(f"{folder}/census_files.parquet").where("file_name like '%\\_both\\_%'").collect())
    return folder, [dict(zip(NAMES, values)) for values in brute.ingest(rows).values()]


def test_figures_as_of_request(spark, delivered):
    folder, rows = delivered
    asked = [r for r in lake_jobs.run_request_dispatch(spark, folder).collect() if r["status"] == "ok"]
    old = lambda year: -math.inf if year is None else year
    totals = {}
    for end in {r["period_end"] for r in asked}:
        records = {}
        for row in rows:
            if old(row["year"]) <= end and old(row["source_year"]) <= end:
                key = tuple(row[c] for c in NAMES[:7])
                version = (old(row["source_year"]), row["value"] is not None, row["value"] or 0)
                records[key] = max(records.get(key, version), version)
        series = defaultdict(lambda: defaultdict(list))
        for key, (_, readable, value) in records.items():
            series[key[0], key[4], key[5]][old(key[1])] += [value] if readable else []
        sums = defaultdict(list)
        for (country, *_), years in series.items():
            sums[country] += years[max(years)]
        totals[end] = {country: int(sum(values, Decimal(0))) for country, values in sums.items() if values}
    want = {(r["request_id"], country): total for r in asked for country, total in totals[r["period_end"]].items()}
    found = lake_jobs.figures_as_of_request(spark, folder).collect()
    assert {(r[0], r[1]): r[2] for r in found} == want and len(found) == len(want) > 0


def test_world_city_ranks(spark, delivered):
    folder, rows = delivered
    series = readings_of(rows)
    groups = defaultdict(list)
    for name, found in series.items():
        groups[name[2:]].append(found)
    want = {}
    for group, own in groups.items():
        for year in {y for found in own for y in found}:
            sizes = [found[max(y for y in found if y <= year)] for found in own if min(found) <= year]
            want[group, year] = sizes
    found = lake_jobs.world_city_ranks(spark, folder).collect()
    assert len(found) == sum(map(len, series.values())) > 0
    for r in found:
        sizes = want[(r["city_type"], r["area"]), r["year"]]
        assert series[tuple(r)[:4]][r["year"]] == r["size"]
        assert (r["world_rank"], r["ranked"]) == (1 + sum(s > r["size"] for s in sizes), len(sizes))
