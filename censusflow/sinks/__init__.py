"""Writers for finished reports."""

from censusflow.sinks.csv_sink import publish_csv, read_published_csv, write_csv
from censusflow.sinks.mongodb import write_mongodb
from censusflow.sinks.observation_table import write_series_table

__all__ = ["publish_csv", "read_published_csv", "write_csv", "write_mongodb", "write_series_table"]
