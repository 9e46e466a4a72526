"""Column expressions (all JVM-side built-ins, no Python UDFs)."""

from censusflow.functions.numbers import (
    growth_ratio,
    percent_change,
    read_decimal,
    read_int,
    round2,
    share,
    truncate,
)
from censusflow.functions.text import blank_to_null, csv_fields, first_csv_field

__all__ = [
    "blank_to_null",
    "csv_fields",
    "first_csv_field",
    "growth_ratio",
    "percent_change",
    "read_decimal",
    "read_int",
    "round2",
    "share",
    "truncate",
]
