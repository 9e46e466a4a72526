"""Aggregate-first operators against their row-level window definitions."""

import pytest
from pyspark.sql import functions as F

from censusflow import operators as ops
from censusflow.functions import truncate
from censusflow.plans import lake_jobs


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_latest_year_totals_equal_summed_snapshot_rows(spark, data_root, sf):
    obs = lake_jobs.by_sex_observations(spark, f"{data_root}/{sf}")
    fast = ops.latest_year_totals(obs, extra=["sex"]).groupBy("country", "sex").agg(F.sum("value").alias("v"))
    slow = ops.latest_snapshot(obs).groupBy("country", "sex").agg(F.sum("value").alias("v"))
    assert rows(fast) == rows(slow)


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_growth_totals_equal_row_level_baselines(spark, data_root, sf):
    obs = ops.within_period(lake_jobs.by_sex_observations(spark, f"{data_root}/{sf}"), 2000, 2015)
    fast = ops.growth_totals(obs)
    slow = ops.series_baseline(obs).groupBy("country", "sex").agg(
        truncate(F.sum("from_value")).alias("from_total"),
        F.sum(truncate("to_value")).alias("to_total"))
    assert rows(fast) == rows(slow)


def test_hot_series_and_copies_give_exact_totals(spark):
    # One made-up series holding most rows, many copies of one record, and a
    # year whose only value is unreadable.
    hot = [("Alba", "2015", "Total", "Both Sexes", "Ash", "City proper", "Estimate", "Final", "2016", "10", None)] * 5000
    other = [("Alba", str(1970 + i % 40), "Total", "Both Sexes", "Ash", "City proper", "Census", "Final",
              str(1971 + i % 40), str(i), None) for i in range(3000)]
    odd = [("Bora", "2010", "Total", "Both Sexes", "Gale", "City proper", "Census", "Final", "2011", "n/a", None),
           ("Bora", "2009", "Total", "Both Sexes", "Gale", "City proper", "Census", "Final", "2010", "7", None)]
    from censusflow.sources.lake import prepare_observations
    raw = spark.createDataFrame(hot + other + odd, "country string, year string, area string, sex string, city string, "
                                "city_type string, record_type string, reliability string, source_year string, "
                                "value string, footnotes string").repartition(16)
    got = dict((r[0], r[1]) for r in ops.group_totals(ops.latest_year_totals(prepare_observations(raw)),
                                                       ["country"]).collect())
    assert got["Alba"] == 10
    assert got["Bora"] is None


def test_city_spellings_match_case_trailing_space_and_unicode_form(spark):
    import unicodedata

    # made-up city names
    names = ["Réloro Låsa"] * 3 + [unicodedata.normalize("NFD", "Réloro Låsa"), "RÉLORO LÅSA", "Réloro Låsa ",
                                   "Reloro Lasa", None]
    obs = spark.createDataFrame([("Alba", n) for n in names] + [("Bora", "RÉLORO LÅSA")], "country string, city string")
    got = sorted((r.country, r.city, r.spelling, r.rows) for r in ops.city_spellings(obs).collect())
    nfd = unicodedata.normalize("NFD", "Réloro Låsa")
    assert got == sorted([("Alba", "Réloro Låsa", s, n) for s, n in
                          [("Réloro Låsa", 3), (nfd, 1), ("RÉLORO LÅSA", 1), ("Réloro Låsa ", 1)]])
    merged = sorted((r.country, r.city) for r in ops.merge_city_spellings(obs).collect() if r.city)
    assert merged.count(("Alba", "Réloro Låsa")) == 6
    assert ("Alba", "Reloro Lasa") in merged and ("Bora", "RÉLORO LÅSA") in merged


def test_reports_as_loaded_by_a_time(spark, data_root):
    import duckdb

    from censusflow.plans import reports as R
    from censusflow.sources.lake import read_observations

    path = f"{data_root}/odd/city_population.parquet"
    cut = duckdb.sql(f"SELECT CAST(quantile_disc(loaded_at, 0.5) AS VARCHAR) FROM '{path}'").fetchall()[0][0]
    early = read_observations(spark, path, loaded_before=cut)
    n_early = early.count()
    assert 0 < n_early < read_observations(spark, path).count()
    text = early._jdf.queryExecution().executedPlan().toString()
    assert "LessThan(loaded_at" in text
    assert R.country_totals(early).count() > 0


def test_broadcast_only_after_the_size_is_proven(spark):
    from censusflow.operators.joins import broadcast_if_small, measure

    small = spark.createDataFrame([(i, "x" * 10) for i in range(100)], "k int, v string")
    big = spark.range(1000).withColumnRenamed("id", "k")
    assert measure(small)[0] == 100 and measure(small)[1] > 100 * 10

    def plan(s):
        return big.join(s, "k")._jdf.queryExecution().executedPlan().toString()

    assert "BroadcastHashJoin" in plan(broadcast_if_small(small))
    too_many_bytes = broadcast_if_small(small, max_bytes=100)
    too_many_rows = broadcast_if_small(small, max_rows=10)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        assert "BroadcastHashJoin" not in plan(too_many_bytes)
        assert "BroadcastHashJoin" not in plan(too_many_rows)
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
