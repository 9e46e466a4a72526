"""Resolve run requests (``key=value`` argument lists) into runs.

Each request resolves to the report, source, sink and period it would run
with, or to the reason it cannot run.  Everything is column expressions
over the argument array, so requests resolve in parallel with no Python.

Rules: an argument splits at ``=``; the key is the text before the first
``=`` and the value the text between the first and second.  An argument
without ``=`` fails the request.  A later argument wins over an earlier one
with the same key, and an empty value unsets the key (the default
applies).  Unknown keys are ignored; keys and values match exactly.
Checks run in order: period values must be integers (optional sign, ASCII
digits, within int range), then the source, the sink and the report name.
A period whose start is after its end still resolves; its reports are
simply empty.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from censusflow.schema import (
    DEFAULT_JOB,
    DEFAULT_LOAD_FROM,
    DEFAULT_PERIOD_END,
    DEFAULT_PERIOD_START,
    DEFAULT_SAVE_TO,
    REPORT_NAMES,
    SINKS,
    SOURCES,
)

_INT_TEXT = r"\A[+-]?[0-9]+\z"


def _setting(args: Column, key: str, default: str) -> Column:
    """Value of the last argument named ``key``; ``default`` if absent or empty."""
    matching = F.filter(args, lambda a: F.substring_index(a, "=", 1) == F.lit(key))
    last = F.try_element_at(matching, F.lit(-1))
    value = F.get(F.split(last, "="), 1)
    return F.when(value.isNull() | (value == ""), F.lit(default)).otherwise(value)


def _is_int(text: Column) -> Column:
    return text.rlike(_INT_TEXT) & text.try_cast("int").isNotNull()


def resolve_requests(requests: DataFrame, id_col: str = "request_id", args_col: str = "args") -> DataFrame:
    """Columns: id_col, status, job, load_from, save_to, period_start int,
    period_end int.  status is one of ok, bad_argument, bad_period,
    bad_source, bad_sink, bad_job; resolved columns are NULL unless ok."""
    args = F.coalesce(F.col(args_col), F.array().cast("array<string>"))
    job = _setting(args, "job", DEFAULT_JOB)
    load_from = _setting(args, "load_from", DEFAULT_LOAD_FROM)
    save_to = _setting(args, "save_to", DEFAULT_SAVE_TO)
    start = _setting(args, "period_start", str(DEFAULT_PERIOD_START))
    end = _setting(args, "period_end", str(DEFAULT_PERIOD_END))
    no_equals = F.exists(args, lambda a: F.coalesce(F.instr(a, "="), F.lit(0)) == 0)
    status = (
        F.when(no_equals, "bad_argument")
        .when(~(_is_int(start) & _is_int(end)), "bad_period")
        .when(~load_from.isin(*SOURCES), "bad_source")
        .when(~save_to.isin(*SINKS), "bad_sink")
        .when(~job.isin(*REPORT_NAMES), "bad_job")
        .otherwise("ok")
    )
    ok = F.col("status") == "ok"
    resolved = requests.select(
        F.col(id_col),
        status.alias("status"),
        job.alias("job"),
        load_from.alias("load_from"),
        save_to.alias("save_to"),
        start.alias("_start"),
        end.alias("_end"),
    )
    return resolved.select(
        id_col,
        "status",
        F.when(ok, F.col("job")).alias("job"),
        F.when(ok, F.col("load_from")).alias("load_from"),
        F.when(ok, F.col("save_to")).alias("save_to"),
        F.when(ok, F.col("_start").try_cast("int")).alias("period_start"),
        F.when(ok, F.col("_end").try_cast("int")).alias("period_end"),
    )

