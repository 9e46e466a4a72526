"""Compare a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import math
import os
from collections import Counter
from decimal import Decimal

import duckdb

TABLES = ["city_population", "city_population_sex", "value_footnotes", "census_files", "run_requests"]


def duck_rows(data_dir: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    for t in TABLES:
        path = f"{data_dir}/{t}.parquet"
        if os.path.isdir(path):
            path = f"{path}/*.parquet"
        if os.path.exists(path) or "*" in path:
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return [tuple(r) for r in con.execute(sql).fetchall()]


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, Decimal):
        return round(float(v), 6)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def same_rows(spark_rows, duck: list[tuple]) -> tuple[bool, str]:
    a = Counter(tuple(_norm(x) for x in r) for r in spark_rows)
    b = Counter(tuple(_norm(x) for x in r) for r in duck)
    if a == b:
        return True, ""
    only_a = list((a - b).elements())[:5]
    only_b = list((b - a).elements())[:5]
    return False, f"spark-only {only_a} duckdb-only {only_b} sizes {sum(a.values())}/{sum(b.values())}"
