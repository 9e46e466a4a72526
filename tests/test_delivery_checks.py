"""Checks of delivered figures, against plain Python over the same lines and on made-up files."""

import re
from collections import defaultdict

import brute
import pytest

from censusflow.plans import lake_jobs

HEADER = ",".join(brute.REQUIRED)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def lines(spark, data_root, request):
    folder = f"{data_root}/{request.param}"
    return folder, [(r.file_name, r.line_no, r.line) for r in spark.read.parquet(f"{folder}/census_files.parquet").collect()]


def made_up(spark, *body, header=HEADER):
    rows = [("a_both_1.csv", n, line) for n, line in enumerate([header, *body], 1)]
    return spark.createDataFrame(rows, "file_name string, line_no long, line string")


def test_last_digits(spark, lines):
    folder, rows = lines
    countries = defaultdict(set)
    for values in brute.ingest(rows).values():
        r = dict(zip(brute.NAMES, values))
        if r["value"] is not None and r["value"] >= 1000 and r["value"] == int(r["value"]):
            countries[r["country"]].add(tuple(v for c, v in r.items() if c not in ("reliability", "footnotes")))
    found = {r["country"]: tuple(r)[1:] for r in lake_jobs.last_digit_check(spark, folder).collect()}
    assert found.keys() == countries.keys() and found
    for country, records in countries.items():
        ends = [int(r[-1]) % 1000 for r in records]
        n = len(ends)
        spread = sum((sum(e % 10 == d for e in ends) - n / 10) ** 2 / (n / 10) for d in range(10))
        assert found[country] == pytest.approx((n, sum(e % 10 == 0 for e in ends) / n, ends.count(0) / n, spread))


def test_footnotes(spark, lines):
    folder, rows = lines
    register = {r["footnote_id"]: r["footnote"] for r in spark.read.parquet(f"{folder}/value_footnotes.parquet").collect()}
    told, cited = defaultdict(set), defaultdict(int)
    for name, own in brute.files(rows).items():
        if not brute.validate([(name, *line) for line in own])[name][0]:
            split = [brute.split(line) for _, line in own]
            start = next((i for i, f in enumerate(split) if i and f[0] == "footnoteSeqID"), len(split))
            for number, text in (f[:2] for f in split[start + 1:] if len(f) > 1):
                if number.strip().isdigit() and text.strip(" "):
                    told[int(number), name].add(text.strip(" "))
    for (name, _), values in brute.ingest(rows).items():
        for number in {int(part) for part in (values[-1] or "").split(",") if part.strip().isdigit()}:
            cited[number, name] += 1
    want = {}
    for number in {number for number, _ in [*told, *cited]}:
        texts = set().union(*(t for (n, _), t in told.items() if n == number))
        unexplained = sum(n for key, n in cited.items() if key[0] == number and number not in register and key not in told)
        want[number] = (sum(n for key, n in cited.items() if key[0] == number), register.get(number), len(texts), unexplained)
    assert {r[0]: tuple(r)[1:] for r in lake_jobs.footnote_check(spark, folder).collect()} == want and want


def test_unreadable_fields(spark, lines):
    folder, rows = lines
    want = {}
    for name, own in brute.files(rows).items():
        header, data = brute._layout(own)
        if all(h in header for h in brute.REQUIRED):
            for number, fields in data:
                r = {c: fields[header.index(h)] if header.index(h) < len(fields) else "" for c, h in zip(brute.NAMES, brute.REQUIRED)}
                for field, more in (("year", ""), ("source_year", ""), ("value", r"(\.[0-9]+)?")):
                    if r[field] and not re.fullmatch(f" *[+-]?[0-9]+{more} *", r[field]):
                        want[name, number, field] = (r[field], r["country"] or None, r["city"] or None)
    assert {tuple(r)[:3]: tuple(r)[3:] for r in lake_jobs.unreadable_fields(spark, folder).collect()} == want and want
