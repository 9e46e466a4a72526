"""CSV and MongoDB sinks."""

import ast
import csv
import glob

import pytest
from pyspark.sql.datasource import DataSource, DataSourceWriter, WriterCommitMessage

from censusflow.sinks import publish_csv, read_published_csv, write_csv, write_mongodb

RECORDED = []


class _Commit(WriterCommitMessage):
    def __init__(self, rows):
        self.rows = rows


class RecordingWriter(DataSourceWriter):
    def __init__(self, options, overwrite):
        self.options = options
        self.overwrite = overwrite

    def write(self, iterator):
        return _Commit([tuple(r) for r in iterator])

    def commit(self, messages):
        rows = [r for m in messages for r in m.rows]
        with open(self.options["record_to"], "a", encoding="utf-8") as fh:
            fh.write(repr((self.overwrite, dict(self.options), sorted(rows))) + "\n")


class RecordingSource(DataSource):
    """Stands in for the MongoDB connector: records what would be written."""

    @classmethod
    def name(cls):
        return "recording_mongodb"

    def writer(self, schema, overwrite):
        return RecordingWriter(self.options, overwrite)


def test_csv_round_trip_with_quotes_and_nulls(spark, scratch):
    df = spark.createDataFrame([("b", 'say "hi", ok', 2), ("a", None, 1)], "k string, text string, n int")
    write_csv(df, f"{scratch}/out", order_by=["k"], single_file=True)
    parts = glob.glob(f"{scratch}/out/part-*.csv")
    assert len(parts) == 1
    with open(parts[0], encoding="utf-8", newline="") as fh:
        rows = list(csv.reader(fh))
    assert rows == [["k", "text", "n"], ["a", "", "1"], ["b", 'say "hi", ok', "2"]]


def test_csv_second_write_replaces_first_when_asked(spark, scratch):
    write_csv(spark.createDataFrame([(1,)], "n int"), f"{scratch}/o")
    write_csv(spark.createDataFrame([(2,)], "n int"), f"{scratch}/o", mode="overwrite")
    assert [r.n for r in spark.read.option("header", True).csv(f"{scratch}/o").collect()] == ["2"]
    with pytest.raises(Exception):
        write_csv(spark.createDataFrame([(3,)], "n int"), f"{scratch}/o")


def test_a_published_report_keeps_spaces_and_is_replaced(spark, scratch):
    rows = [("Alba", 1), ("Alba ", 2), (" Alba", 3), (None, 4), ('"A", b', 5)]
    for report in ([("old", 9)], rows):
        publish_csv(spark.createDataFrame(report, "country string, inhabitants bigint"), f"{scratch}/report", order_by=["country"])
    found = read_published_csv(spark, f"{scratch}/report", "country string, inhabitants bigint")
    assert {tuple(r) for r in found.collect()} == set(rows)


def test_mongodb_sink_options_and_rows(spark, scratch):
    # No database or connector here: a recording source stands in for it.
    spark.dataSource.register(RecordingSource)
    record = f"{scratch}/record.txt"
    df = spark.createDataFrame([("Alba", 3810000)], "country string, inhabitants bigint").repartition(2)
    write_mongodb(df, "mongodb://db.example/", "census", "country_totals",
                  options={"record_to": record}, fmt="recording_mongodb")
    with open(record, encoding="utf-8") as fh:
        overwrite, options, rows = ast.literal_eval(fh.readline())
    assert overwrite is True
    assert options["collection"] == "country_totals" and options["database"] == "census"
    assert rows == [("Alba", 3810000)]
