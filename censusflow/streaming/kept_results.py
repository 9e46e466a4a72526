"""Small results per file, kept up to date while the lines of files arrive.

A stream of a line table brings rows in any order, and a file's lines can be
spread over several batches.  A file can only be parsed as a whole, since its
header, quotes and trailer tell what a line means.  So each batch parses the
files it has lines of, and keeps what a report needs to know of them:

* Of a file that arrives in one batch, every row is read once.
* Only if a batch brings more lines of an earlier file are the batches that
  hold the rest read again.
* Every batch writes folders of its own.  Replayed after a failure, it replaces
  what its earlier attempt wrote, and nothing is lost or counted twice.  The list of
  its files is written last, so readers never see half of a batch.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

LINES = "lines"
ARRIVED = "arrived"


class KeptResults:
    """``foreachBatch`` function that keeps results of files, told apart by ``key``.

    ``summarise`` takes the lines of whole files and returns named tables, each
    with the key's columns.  ``latest`` reads them back."""

    def __init__(self, state_dir: str, key: Sequence[str], summarise: Callable[[DataFrame], dict[str, DataFrame]]):
        self.state_dir, self.key, self.summarise = state_dir.rstrip("/"), list(key), summarise

    def _folder(self, table: str, batch_id: int) -> str:
        return f"{self.state_dir}/{table}/batch_id={batch_id}"

    def _arrived(self, spark: SparkSession) -> DataFrame | None:
        """The files of every batch so far, or None before the first one is done."""
        try:
            return spark.read.parquet(f"{self.state_dir}/{ARRIVED}")
        except AnalysisException:
            return None

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch.write.mode("overwrite").parquet(self._folder(LINES, batch_id))
        lines = spark.read.parquet(self._folder(LINES, batch_id))
        files = lines.select(*self.key).distinct()
        arrived = self._arrived(spark)
        if arrived is not None:
            # One number for each batch that the same files came in.
            begun = arrived.where(F.col("batch_id") < batch_id).join(files, self.key, "left_semi").select("batch_id").distinct().collect()
            if begun:
                earlier = spark.read.parquet(*(self._folder(LINES, row.batch_id) for row in begun)).select(lines.columns)
                lines = lines.unionByName(earlier.join(files, self.key, "left_semi"))
        for table, rows in self.summarise(lines).items():
            rows.write.mode("overwrite").parquet(self._folder(table, batch_id))
        files.write.mode("overwrite").parquet(self._folder(ARRIVED, batch_id))

    def latest(self, spark: SparkSession, table: str) -> DataFrame:
        """The rows of ``table`` that the latest batch of each file gave."""
        newest = spark.read.parquet(f"{self.state_dir}/{ARRIVED}").groupBy(*self.key).agg(F.max("batch_id").alias("batch_id"))
        return spark.read.parquet(f"{self.state_dir}/{table}").join(newest, [*self.key, "batch_id"]).drop("batch_id")


def follow_lines(spark: SparkSession, table_path: str, schema: str, kept: KeptResults,
                 available_now: bool = True, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Start reading the Parquet line table at ``table_path`` as a stream into ``kept``.

    With ``available_now`` it stops once it has read all there is; started again, it
    goes on where it stopped.  Otherwise it keeps waiting for new rows."""
    reader = spark.readStream.schema(schema).option("maxFileAge", "36500d")  # old timestamps are new files too
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    # As a pattern, the path may be that of a single file as well as a folder's.
    pattern = f"{table_path[:-1]}[{table_path[-1]}]"
    writer = reader.parquet(pattern).writeStream.foreachBatch(kept).option("checkpointLocation", f"{kept.state_dir}/checkpoint")
    return (writer.trigger(availableNow=True) if available_now else writer).start()
