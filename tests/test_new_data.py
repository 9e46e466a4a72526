"""Reports and ingests over data that changes between calls, on small made-up tables."""

import os
import time

import brute
from censusflow.plans import lake_jobs, reports
from censusflow.plans.dispatch import resolve_requests
from censusflow.sources.lake import prepare_observations
from censusflow.streaming.file_ingest import read_stream_output, start_file_ingest

FIELDS = ("country", "year", "area", "sex", "city", "city_type", "record_type", "reliability", "source_year", "value", "footnotes")


def record(value, year="2010", city="Ash", sex="Both Sexes", source_year="2012"):
    return ("Alba", year, "Total", sex, city, "City proper", "Census", "Final", source_year, value, None)


def lake(spark, rows):
    return spark.createDataFrame(rows, ", ".join(f"{c} string" for c in FIELDS))


def test_totals_see_rows_that_land_between_calls(spark, scratch):
    path = f"{scratch}/city_population.parquet"
    lake(spark, [record("100")]).write.parquet(path)
    assert [r[1] for r in lake_jobs.country_totals_merged_spellings(spark, scratch).collect()] == [100]
    lake(spark, [record("50", city="Oak")]).coalesce(1).write.parquet(f"{scratch}/more")
    (part,) = [f for f in os.listdir(f"{scratch}/more") if f.endswith(".parquet")]
    os.link(f"{scratch}/more/{part}", f"{path}/{part}")  # by another writer than this session
    assert [r[1] for r in lake_jobs.country_totals_merged_spellings(spark, scratch).collect()] == [150]
    assert [r[1] for r in lake_jobs.country_totals(spark, scratch).collect()] == [150]
    assert spark.sparkContext._jsc.getPersistentRDDs().isEmpty()


def test_record_under_two_spellings_counts_once(spark):
    raw = lake(spark, [record("100"), record("100", city="ASH")])
    assert [r[1] for r in reports.country_totals(prepare_observations(raw, merge_spellings=True)).collect()] == [100]


def test_flat_series_with_an_unreadable_record_has_no_growth(spark):
    flat = [record("500", year=str(y), sex="Male") for y in range(2010, 2014)]
    for year in ("2010", "2013"):
        raw = lake(spark, [*flat, record("n/a", year=year, sex="Male", source_year="2011")])
        (row,) = reports.country_growth(prepare_observations(raw)).collect()
        assert row["dynamics"] == 1.0


def test_period_with_a_line_feed_is_not_a_number(spark):
    requests = spark.createDataFrame([(1, ["period_start=2011\n"])], "request_id long, args array<string>")
    assert resolve_requests(requests).first()["status"] == "bad_period"


def test_stream_ingests_a_file_with_an_old_timestamp_after_a_restart(spark, scratch):
    header = "Country or Area,Year,Area,Sex,City,City type,Record Type,Reliability,Source Year,Value,Value Footnotes"
    os.makedirs(f"{scratch}/in")

    def land(name, age_days=0):
        with open(f"{scratch}/in/{name}", "w") as file:
            file.write(f"{header}\nAlba,2010,Total,Both Sexes,Ash,City proper,Census,Final,2012,100,\n")
        os.utime(f"{scratch}/in/{name}", (time.time() - age_days * 86400,) * 2)
        start_file_ingest(spark, f"{scratch}/in", f"{scratch}/out", f"{scratch}/check").awaitTermination()

    land("a_both_1.csv")
    land("b_both_1.csv", age_days=30)
    assert sorted(r["file_name"] for r in read_stream_output(spark, f"{scratch}/out").collect()) == ["a_both_1.csv", "b_both_1.csv"]


def test_delivered_totals_add_every_line_of_the_newest_year(spark, data_root):
    lines = spark.read.parquet(f"{data_root}/sf0.001/census_files.parquet").where("file_name like '%both%'").select("file_name", "line_no", "line")
    series = {}
    for row in brute.ingest([tuple(r) for r in lines.collect()]).values():
        country, year, city, kind, value = row[0], row[1], row[4], row[5], row[9]
        series.setdefault((country, city, kind), []).append((-1 if year is None else year, value))
    want = {}
    for (country, _, _), rows in series.items():
        newest = max(year for year, _ in rows)
        for year, value in rows:
            if year == newest and value is not None:
                want[country] = want.get(country, 0) + value
    found = lake_jobs.delivered_country_totals(spark, f"{data_root}/sf0.001").collect()
    assert {r["country"]: r["inhabitants"] for r in found} == {c: int(v) for c, v in want.items()} and len(found) == len(want)
