"""The six reports on hand-made inputs with hand-derived results."""

import fixtures
import pytest
from pyspark.sql import functions as F

from censusflow.plans import reports
from censusflow.sources.csv_files import read_csv
from censusflow.sources.lake import type_observations


@pytest.fixture
def totals(spark, scratch):
    path = f"{scratch}/both.csv"
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(fixtures.TOTALS_CSV)
    return read_csv(spark, path)


@pytest.fixture
def by_sex(spark):
    rows = [(c, str(y), "Total", s, city, "City proper", "Estimate", "Final", str(sy), v, None)
            for c, city, s, y, v, sy in fixtures.BY_SEX_ROWS]
    raw = spark.createDataFrame(rows, "country string, year string, area string, sex string, city string, "
                                "city_type string, record_type string, reliability string, source_year string, "
                                "value string, footnotes string")
    return type_observations(raw)


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_ingest_keeps_rows_with_values(totals):
    assert totals.count() == 14


def test_country_totals(totals):
    assert rows(reports.country_totals(totals)) == fixtures.COUNTRY_TOTALS


def test_large_city_counts(totals):
    assert rows(reports.large_city_counts(totals)) == fixtures.LARGE_CITY_COUNTS


def test_largest_cities(totals):
    got = rows(reports.largest_cities(totals))
    assert sorted(got, key=lambda r: (r[0], r[1] or "")) == sorted(fixtures.LARGEST_CITIES, key=lambda r: (r[0], r[1] or ""))


def test_sex_shares(by_sex):
    assert rows(reports.sex_shares(by_sex)) == fixtures.SEX_SHARES


def test_fastest_growing(by_sex):
    assert rows(reports.fastest_growing(by_sex, 2010, 2017)) == fixtures.FASTEST_GROWING


def test_fastest_declining(by_sex):
    assert rows(reports.fastest_declining(by_sex, 2010, 2017)) == fixtures.FASTEST_DECLINING


def test_period_start_after_end_is_empty(by_sex):
    assert reports.fastest_growing(by_sex, 2017, 2010).count() == 0
    assert reports.fastest_declining(by_sex, 2017, 2010).count() == 0


def test_header_only_gives_empty_reports_with_schema(spark, scratch):
    path = f"{scratch}/empty.csv"
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(fixtures.TOTALS_CSV.splitlines()[0] + "\n")
    obs = read_csv(spark, path)
    out = reports.country_totals(obs)
    assert out.count() == 0
    assert out.columns == ["country", "inhabitants"]


def test_reordered_and_extra_columns_bind_by_name(spark, scratch, totals):
    import csv
    import io

    src = list(csv.reader(io.StringIO(fixtures.TOTALS_CSV)))
    header = src[0]
    order = list(reversed(range(len(header))))
    path = f"{scratch}/reordered.csv"
    with open(path, "w", encoding="utf-8", newline="") as fh:
        w = csv.writer(fh)
        w.writerow([header[i] for i in order] + ["Comment"])
        for r in src[1:]:
            if len(r) == len(header):
                w.writerow([r[i] for i in order] + ["x"])
    assert rows(reports.country_totals(read_csv(spark, path))) == fixtures.COUNTRY_TOTALS


def test_missing_required_column_is_an_error(spark, scratch):
    path = f"{scratch}/missing.csv"
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(fixtures.TOTALS_CSV.replace("Reliability,", "", 1))
    with pytest.raises(ValueError):
        read_csv(spark, path)


def test_lower_case_sex_counts_for_neither(by_sex):
    lowered = by_sex.withColumn("sex", F.when(F.col("country") == "Cora", F.lower("sex")).otherwise(F.col("sex")))
    got = dict((r[0], (r[1], r[2])) for r in rows(reports.sex_shares(lowered)))
    assert got["Cora"] == (None, None)


def test_totals_beyond_int_range_are_exact(spark):
    raw = spark.createDataFrame(
        [("Zeta", "2015", "Total", "Both Sexes", f"C{i}", "City proper", "Estimate", "Final", "2016", "1000000000", None)
         for i in range(3)],
        "country string, year string, area string, sex string, city string, city_type string, record_type string, "
        "reliability string, source_year string, value string, footnotes string")
    assert rows(reports.country_totals(type_observations(raw))) == [("Zeta", 3000000000)]


def test_results_ignore_partitioning(totals):
    a = rows(reports.largest_cities(totals))
    b = rows(reports.largest_cities(totals.repartition(7)))
    assert a == b
