"""censusflow: yearly city head counts, ingested and reported with Spark.

The library reads census observations (raw CSV deliveries held as line
tables, files by path, URLs, a landing folder, or an observation lake),
turns them into typed rows, and computes six country reports from them.
Every function takes and returns DataFrames; the caller owns the
SparkSession and decides where results go.

Where to start:

* ``censusflow.plans.lake_jobs`` -- one function per job over a lake folder.
* ``censusflow.plans.reports`` -- the six reports over typed observations.
* ``censusflow.sources`` -- readers; ``censusflow.sinks`` -- writers.
* ``censusflow.streaming.file_ingest`` -- the landing-folder stream.
"""

__version__ = "0.1.0"
