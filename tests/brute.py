"""Plain-Python versions of the delivery checks, ingest and request
resolution, written independently of the Spark code (stdlib csv module),
used as the expected results in tests."""

from __future__ import annotations

import csv
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

REQUIRED = ["Country or Area", "Year", "Area", "Sex", "City", "City type", "Record Type",
            "Reliability", "Source Year", "Value", "Value Footnotes"]
NAMES = ["country", "year", "area", "sex", "city", "city_type", "record_type", "reliability",
         "source_year", "value", "footnotes"]


def split(line: str) -> list[str]:
    if line == "":
        return [""]
    return next(csv.reader([line], quotechar='"', doublequote=True, strict=False))


def _int(t):
    if t is None:
        return None
    t = t.strip()
    s = t[1:] if t[:1] in "+-" else t
    if not s.isascii() or not s.isdigit():
        return None
    v = int(t)
    return v if -2**31 <= v < 2**31 else None


def _dec(t):
    if t is None:
        return None
    try:
        d = Decimal(t.strip())
    except InvalidOperation:
        return None
    if not d.is_finite():
        return None
    return d.quantize(Decimal("0.0001"), rounding=ROUND_HALF_UP)


def files(rows):
    """rows: iterable of (key, line_no, line) -> {key: [(line_no, line), ...] sorted}."""
    out = {}
    for k, n, line in rows:
        out.setdefault(k, []).append((n, line))
    for v in out.values():
        v.sort()
    return out


def _layout(lines):
    header = split(dict(lines).get(1, "")) if 1 in dict(lines) else []
    data = []
    for n, line in lines:
        if n == 1:
            continue
        f = split(line)
        if f[0] == "footnoteSeqID":
            break
        if line == "":
            continue
        data.append((n, f))
    return header, data


def validate(rows):
    out = {}
    for k, lines in files(rows).items():
        header, data = _layout(lines)
        missing = [h for h in REQUIRED if h not in header]
        extra = [h for h in header if h not in REQUIRED]
        short = sum(1 for _, f in data if len(f) < len(header))
        kept = 0
        if not missing:
            vi = header.index("Value")
            kept = sum(1 for _, f in data if vi < len(f) and f[vi] != "")
        out[k] = (missing, extra, len(data), short, kept)
    return out


def ingest(rows):
    out = {}
    for k, lines in files(rows).items():
        header, data = _layout(lines)
        if any(h not in header for h in REQUIRED):
            continue
        pos = [header.index(h) for h in REQUIRED]
        for n, f in data:
            vals = [f[p] if p < len(f) and f[p] != "" else None for p in pos]
            if vals[9] is None:
                continue
            vals[1] = _int(vals[1])
            vals[8] = _int(vals[8])
            vals[9] = _dec(vals[9])
            out[(k, n)] = tuple(vals)
    return out


def resolve(args):
    settings = {}
    for a in args:
        if "=" not in a:
            return ("bad_argument", None, None, None, None, None)
        parts = a.split("=")
        settings[parts[0]] = parts[1]
    settings = {k: v for k, v in settings.items() if v != ""}
    job = settings.get("job", "population")
    lf = settings.get("load_from", "path")
    st = settings.get("save_to", "mongodb")
    ps = settings.get("period_start", "2010")
    pe = settings.get("period_end", "2017")

    def isint(t):
        s = t[1:] if t[:1] in "+-" else t
        return s.isascii() and s.isdigit() and -2**31 <= int(t) < 2**31

    if not (isint(ps) and isint(pe)):
        return ("bad_period", None, None, None, None, None)
    if lf not in ("path", "url"):
        return ("bad_source", None, None, None, None, None)
    if st not in ("csv", "mongodb"):
        return ("bad_sink", None, None, None, None, None)
    if job not in ("population", "countMillionCities", "top5Cities", "ratioPopulation",
                   "top5BestDynamics", "top5WorstDynamics"):
        return ("bad_job", None, None, None, None, None)
    return ("ok", job, lf, st, int(ps), int(pe))
