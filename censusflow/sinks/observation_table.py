"""Typed observations saved as a table bucketed by series.

Every report groups by city series before it groups by country.  A table
bucketed by ``(country, city)`` is already hash-partitioned the way those
groupings need (any grouping whose keys include both columns), so reports
over it run their series-level aggregates and windows without shuffling;
only the small per-country results still move.  Write it once after
ingest (copies removed, types fixed) and report from it many times.

Rows within a bucket are sorted by city type and year, which is the order
the per-series steps consume them in.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

SERIES_BUCKET_COLUMNS = ("country", "city")


def write_series_table(obs: DataFrame, table: str, buckets: int, mode: str = "errorifexists",
                       path: str | None = None) -> None:
    """Save ``obs`` as the catalog table ``table`` in ``buckets`` buckets by
    ``(country, city)``, sorted by ``(city_type, year)`` within each.

    Choose ``buckets`` so one bucket holds a few hundred MB.  With ``path``
    the table's files go there (an external table).
    """
    writer = (obs.write.format("parquet").mode(mode)
              .bucketBy(buckets, *SERIES_BUCKET_COLUMNS).sortBy("city_type", "year"))
    if path:
        writer = writer.option("path", path)
    writer.saveAsTable(table)
