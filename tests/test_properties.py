"""Properties that hold for any input."""

import csv
import io

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from censusflow import operators as ops
from censusflow.functions import csv_fields
from censusflow.plans import lake_jobs, reports

FIELD = st.text(alphabet=st.sampled_from(list('ab ,"é\t;x')), max_size=8)


def encode(fields):
    out = io.StringIO()
    csv.writer(out, quoting=csv.QUOTE_MINIMAL, lineterminator="").writerow(fields)
    return out.getvalue()


@settings(max_examples=30, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.lists(FIELD, min_size=1, max_size=6), min_size=1, max_size=20))
def test_csv_fields_round_trip(spark, rows):
    # a single empty field encodes as an empty line, which splits as one empty field
    lines = [encode(r) for r in rows]
    df = spark.createDataFrame([(i, line) for i, line in enumerate(lines)], "i int, line string")
    got = {r.i: r.f for r in df.select("i", csv_fields("line").alias("f")).collect()}
    for i, r in enumerate(rows):
        want = r if encode(r) != "" else [""]
        assert got[i] == want


def test_latest_snapshot_is_idempotent(spark, data_root):
    obs = lake_jobs.totals_observations(spark, f"{data_root}/odd")
    once = ops.latest_snapshot(obs)
    twice = ops.latest_snapshot(once)
    assert once.exceptAll(twice).count() == 0 and twice.exceptAll(once).count() == 0


def test_at_most_k_cities_per_country(spark, data_root):
    df = lake_jobs.largest_cities(spark, f"{data_root}/odd")
    assert df.groupBy("country").count().where(F.col("count") > 5).count() == 0


def test_growth_and_decline_have_their_signs(spark, data_root):
    for sf in ["sf0.01", "odd"]:
        up = lake_jobs.fastest_growing(spark, f"{data_root}/{sf}").collect()
        down = lake_jobs.fastest_declining(spark, f"{data_root}/{sf}").collect()
        assert all(r.percents_both >= 0 for r in up)
        assert all(r.percents_both <= 0 for r in down)
        assert len(up) <= 5 and len(down) <= 5


def test_reports_ignore_partitioning_and_row_order(spark, data_root):
    base = lake_jobs.by_sex_observations(spark, f"{data_root}/odd")
    shuffled = base.repartition(13).orderBy(F.rand(7))
    for fn in [reports.sex_shares, reports.fastest_growing, reports.fastest_declining]:
        assert sorted(map(tuple, fn(base).collect())) == sorted(map(tuple, fn(shuffled).collect())), fn.__name__
