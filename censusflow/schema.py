"""Names shared by readers, reports and jobs."""

from __future__ import annotations

# CSV header of a census delivery, in the published order, mapped to the
# canonical column name used everywhere in the library.
HEADER_TO_COLUMN = {
    "Country or Area": "country",
    "Year": "year",
    "Area": "area",
    "Sex": "sex",
    "City": "city",
    "City type": "city_type",
    "Record Type": "record_type",
    "Reliability": "reliability",
    "Source Year": "source_year",
    "Value": "value",
    "Value Footnotes": "footnotes",
}

REQUIRED_HEADERS = list(HEADER_TO_COLUMN)
OBSERVATION_COLUMNS = list(HEADER_TO_COLUMN.values())

# First field of the line that starts the footnote trailer of a delivery.
FOOTNOTE_MARKER = "footnoteSeqID"

# The only two sex labels the by-sex reports recognise (exact, case-sensitive).
MALE = "Male"
FEMALE = "Female"

# Typed observation schema (DDL) produced by every reader.
OBSERVATION_TYPES = {
    "country": "string",
    "year": "int",
    "area": "string",
    "sex": "string",
    "city": "string",
    "city_type": "string",
    "record_type": "string",
    "reliability": "string",
    "source_year": "int",
    "value": "decimal(20,4)",
    "footnotes": "string",
}

# Report (job) names as run requests spell them.
REPORT_NAMES = [
    "population",
    "countMillionCities",
    "top5Cities",
    "ratioPopulation",
    "top5BestDynamics",
    "top5WorstDynamics",
]

# Run defaults: report, source, sink and period.
DEFAULT_JOB = "population"
DEFAULT_LOAD_FROM = "path"
DEFAULT_SAVE_TO = "mongodb"
DEFAULT_PERIOD_START = 2010
DEFAULT_PERIOD_END = 2017
SOURCES = ["path", "url"]
SINKS = ["csv", "mongodb"]

# Report parameters.
MILLION = 1_000_000
TOP_K = 5
