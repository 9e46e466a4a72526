"""Readers that turn census data into typed observation rows."""

from censusflow.sources.census_lines import (
    bind_observations,
    census_observations,
    data_lines,
    file_layouts,
    rejected_files,
)
from censusflow.sources.lake import prepare_observations, read_lake_table, read_observations, type_observations

__all__ = [
    "bind_observations",
    "census_observations",
    "data_lines",
    "file_layouts",
    "prepare_observations",
    "read_lake_table",
    "read_observations",
    "rejected_files",
    "type_observations",
]
