"""Delivery validation and ingest against a plain-Python parse."""

import brute
import pytest

from censusflow.plans.dispatch import resolve_requests
from censusflow.plans.validation import validate_census_files
from censusflow.functions import csv_fields
from censusflow.sources.census_lines import census_observations

HEADER = ("Country or Area,Year,Area,Sex,City,City type,Record Type,Reliability,Source Year,Value,"
          "Value Footnotes")

# Made-up delivery files with the dirt real deliveries carry.
ODD_FILES = {
    "a_both_1.csv": [
        HEADER + ",Comment",
        '"Bora, Republic of",2011,Total,Both Sexes,Gale,City proper,Census,"Final, complete",2012,80000,"1,2",x',
        ',2012,Total,Both Sexes,Isle,City proper,Census,Final,2013, 123.456789,,',
        'Cora,2012*,Total,Both Sexes,"Say ""hi"", ok",City proper,Census,Final,,n/a,,',
        'Dora,2013,Total,Both Sexes,Jade,City proper,Census,Final,2014,,,',
        '',
        'Elba,2014,Total,Both Sexes,Kite,City proper',
        'Fara,2015,Total,Both Sexes,Lark,City proper,Census,Final,2016,1 234,7',
        '"footnoteSeqID","Footnote"',
        '1,"A note, quoted"',
        'Gala,2016,Total,Both Sexes,Moss,City proper,Census,Final,2017,5,,',
        '',
    ],
    "b_fm_1.csv": [
        "Year,City,Record Type,Source Year,Value Footnotes,Sex,Reliability,City type,Value,Country or Area,Area",
        "2010,Ash,Census,2011,,Male,Final,City proper,100,Alba,Total",
        "2010,Ash,Census,2011,,Female,Final,City proper,0,Alba,Total",
        "2011,Ash,Census,2012,,Female,Final,City proper",
    ],
    "c_both_2.csv": [
        "Country or Area,Year,Area,Sex,City,City type,Record Type,Source Year,Value,Value Footnotes",
        "Alba,2010,Total,Both Sexes,Ash,City proper,Census,2011,100,",
    ],
    "d_other.csv": [
        HEADER,
        "Alba,2010,Total,Both Sexes,Ash,City proper,Census,Final,2011,100,",
    ],
}


@pytest.fixture
def odd_lines(spark):
    rows = [(name, n, line) for name, lines in ODD_FILES.items() for n, line in enumerate(lines, start=1)]
    return rows, spark.createDataFrame(rows, "file_name string, line_no bigint, line string")


def test_field_splitting_matches_csv_module(spark):
    samples = ["a,,b", ",a", "", "a,", '"x,y",z', '"say ""hi"", ok",2', '"",""', "x" * 3000 + ',"' + "y," * 2000 + '"']
    df = spark.createDataFrame([(s,) for s in samples], "line string")
    got = [r[0] for r in df.select(csv_fields("line")).collect()]
    assert got == [brute.split(s) for s in samples]


def test_validation_on_odd_files(odd_lines):
    rows, df = odd_lines
    got = {r[0]: tuple(r[1:]) for r in validate_census_files(df).collect()}
    assert got == brute.validate(rows)
    assert got["c_both_2.csv"][0] == ["Reliability"] and got["c_both_2.csv"][4] == 0
    assert got["a_both_1.csv"][1] == ["Comment"]


def test_ingest_on_odd_files(odd_lines):
    rows, df = odd_lines
    got = {(r[0], r[1]): tuple(r[2:]) for r in census_observations(df).collect()}
    assert got == brute.ingest(rows)
    # no rows from the file lacking a column, none after the trailer
    assert not any(k[0] == "c_both_2.csv" for k in got)
    assert ("a_both_1.csv", 11) not in got


def test_ingest_with_a_shuffle_join_gives_the_same_rows(odd_lines):
    rows, df = odd_lines
    got = {(r[0], r[1]): tuple(r[2:]) for r in census_observations(df, max_broadcast_files=0).collect()}
    assert got == brute.ingest(rows)


@pytest.mark.parametrize("sf", ["sf0.001", "sf0.01", "odd"])
def test_validation_and_ingest_on_delivery_tables(spark, data_root, sf):
    df = spark.read.parquet(f"{data_root}/{sf}/census_files.parquet").select("file_name", "line_no", "line")
    rows = [tuple(r) for r in df.collect()]
    assert {r[0]: tuple(r[1:]) for r in validate_census_files(df).collect()} == brute.validate(rows)
    assert {(r[0], r[1]): tuple(r[2:]) for r in census_observations(df).collect()} == brute.ingest(rows)


# Made-up run requests covering every resolution rule.
REQUESTS = [
    [],
    ["job=top5Cities"],
    ["job=top5Cities", "job="],
    ["job= population"],
    ["job=Population"],
    ["verbose", "job=population"],
    ["note=run=20", "job=top5BestDynamics"],
    ["job=top5Cities=x"],
    ["period_start=2017 "],
    ["period_start=+2000", "period_end=-5"],
    ["period_start=99999999999"],
    ["period_start=2015", "period_end=2010"],
    ["load_from=hdfs", "save_to=parquet", "job=nope"],
    ["save_to=parquet", "job=nope"],
    ["job=nope", "load_from=url", "save_to=csv"],
    ["period_end=", "period_start=", "load_from=", "save_to="],
    ["=x"],
]


def test_dispatch_rules(spark):
    df = spark.createDataFrame(list(enumerate(REQUESTS)), "request_id bigint, args array<string>")
    got = {r[0]: tuple(r[1:]) for r in resolve_requests(df).collect()}
    assert got == {i: brute.resolve(a) for i, a in enumerate(REQUESTS)}


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_dispatch_on_request_tables(spark, data_root, sf):
    df = spark.read.parquet(f"{data_root}/{sf}/run_requests.parquet")
    got = {r[0]: tuple(r[1:]) for r in resolve_requests(df).collect()}
    assert got == {r.request_id: brute.resolve(r.args) for r in df.collect()}
