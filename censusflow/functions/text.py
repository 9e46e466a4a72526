"""Text expressions: RFC 4180 field splitting and blank handling.

A CSV line is split with a single regular expression evaluated inside the
JVM, so parsing stays in generated code and never crosses into Python.
Each match consumes the comma that precedes a field (the line is given a
leading comma), which keeps every match non-empty and makes leading,
trailing and consecutive empty fields come out right.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One field: a quoted field (quotes doubled inside) or a run of non-commas.
# The quoted branch repeats only once per doubled quote, so very long fields
# do not deepen the regex engine's recursion.
_FIELD = r',("[^"]*(?:""[^"]*)*"|[^,]*)'


def _as_col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _unquote(x: Column) -> Column:
    quoted = (F.length(x) >= 2) & x.startswith('"') & x.endswith('"')
    inner = x.substr(F.lit(2), F.length(x) - F.lit(2))
    return F.when(quoted, F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(x)


def csv_fields(line: Column | str) -> Column:
    """Split an RFC 4180 line into an array of field texts.

    Quoted fields lose their enclosing quotes and doubled quotes become one.
    Empty fields stay empty strings; a NULL line gives NULL.  An empty line
    is one empty field.
    """
    raw = F.regexp_extract_all(F.concat(F.lit(","), _as_col(line)), F.lit(_FIELD), 1)
    return F.transform(raw, _unquote)


def first_csv_field(line: Column | str) -> Column:
    """The first field of an RFC 4180 line, unquoted."""
    return F.get(csv_fields(line), 0)


def blank_to_null(c: Column | str) -> Column:
    """Empty text becomes NULL; anything else, spaces included, is kept."""
    c = _as_col(c)
    return F.when(c != "", c)
