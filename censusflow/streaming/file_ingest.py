"""Continuous ingest of census CSV files dropped into a landing folder.

A Structured Streaming file source picks up new files; its checkpoint
remembers which files it has handed out, so a restarted query resumes
where it stopped.  Every micro-batch is parsed with the same line-table
code as the batch ingest and written with ``foreachBatch``:

* Outputs are partitioned by batch id and written with dynamic partition
  overwrite, so a batch replayed after a failure replaces its own earlier
  attempt instead of adding to it: no file is lost or repeated.
* A registry of delivered files (also partitioned by batch id) makes a
  file delivered again under the same name, in any sub-folder, count
  once; each batch consults only the registry of earlier batches.  The
  registry holds each file's missing required columns, so it is also the
  record of rejected files (``read_rejected``).

Landing files are read with Spark's splittable line reader, so a large
file spreads over many tasks; line numbers are recovered per micro-batch
from the file split offsets (see ``sources.text_lines``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.errors import AnalysisException

from censusflow.schema import OBSERVATION_TYPES
from censusflow.sources.text_lines import first_path_per_name, number_lines, split_offsets, with_read_order
from censusflow.sources.census_lines import bind_observations, data_lines, file_layouts

OBSERVATIONS = "observations"
DELIVERED = "delivered"


REGISTRY_SCHEMA = "file_name string, missing_columns array<string>, batch_id bigint"


def _read_registry(spark: SparkSession, path: str) -> DataFrame | None:
    """The delivered-file registry, or None before the first batch wrote it."""
    try:
        return spark.read.schema(REGISTRY_SCHEMA).parquet(path)
    except AnalysisException:
        return None


class LandingBatchWriter:
    """``foreachBatch`` function writing one micro-batch of landing files."""

    def __init__(self, output_dir: str):
        self.output_dir = output_dir.rstrip("/")

    def path(self, table: str) -> str:
        return f"{self.output_dir}/{table}"

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        ided = with_read_order(batch).persist()
        try:
            # One path per file name: a name delivered twice (in two folders)
            # counts once, here and against earlier batches.  Decided on the
            # small per-split table, before any line is joined.
            splits = first_path_per_name(split_offsets(ided))
            registry = _read_registry(spark, self.path(DELIVERED))
            if registry is not None:
                earlier = registry.where(F.col("batch_id") < batch_id).select("file_name")
                splits = splits.join(earlier, on="file_name", how="left_anti")
            lines = number_lines(ided, splits).select("file_name", "line_no", "line")
            layouts = file_layouts(lines).persist()
            try:
                self._write(bind_observations(data_lines(lines, layouts)), OBSERVATIONS, batch_id)
                self._write(layouts.select("file_name", "missing_columns"), DELIVERED, batch_id)
            finally:
                layouts.unpersist()
        finally:
            ided.unpersist()

    def _write(self, df: DataFrame, table: str, batch_id: int) -> None:
        (df.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
           .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
           .partitionBy("batch_id").parquet(self.path(table)))


def start_file_ingest(spark: SparkSession, landing_dir: str, output_dir: str, checkpoint_location: str,
                      available_now: bool = True, processing_time: str | None = None,
                      max_files_per_trigger: int | None = None,
                      batch_writer: LandingBatchWriter | None = None) -> StreamingQuery:
    """Start ingesting files from ``landing_dir`` (sub-folders included).

    With ``available_now`` the query processes every file present and
    stops; otherwise it polls every ``processing_time``.  ``batch_writer``
    replaces the default ``LandingBatchWriter(output_dir)``, e.g. to add
    steps after each batch.
    """
    reader = (spark.readStream.format("text").option("lineSep", "\n")
              .option("recursiveFileLookup", True)
              # A file counts as new however old its timestamp is.
              .option("maxFileAge", "36500d"))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    files = reader.load(landing_dir).select(
        F.col("_metadata.file_path").alias("file_path"),
        F.col("_metadata.file_name").alias("file_name"),
        F.col("_metadata.file_block_start").alias("block_start"),
        F.col("value").alias("line"))
    writer = (files.writeStream.foreachBatch(batch_writer or LandingBatchWriter(output_dir))
              .option("checkpointLocation", checkpoint_location))
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def observation_schema() -> str:
    """DDL of the stream's observation table (batch id included)."""
    typed = ", ".join(f"{c} {t}" for c, t in OBSERVATION_TYPES.items())
    return f"file_name string, line_no bigint, {typed}, batch_id bigint"


def read_stream_output(spark: SparkSession, output_dir: str) -> DataFrame:
    """Every observation row the ingest has written so far."""
    return (spark.read.schema(observation_schema()).parquet(f"{output_dir.rstrip('/')}/{OBSERVATIONS}")
            .drop("batch_id"))


def read_rejected(spark: SparkSession, output_dir: str) -> DataFrame:
    """Files the ingest rejected so far, with the required columns they lack:
    file_name, missing_columns."""
    registry = _read_registry(spark, f"{output_dir.rstrip('/')}/{DELIVERED}")
    if registry is None:
        return spark.createDataFrame([], "file_name string, missing_columns array<string>")
    return registry.where(F.size("missing_columns") > 0).select("file_name", "missing_columns")
