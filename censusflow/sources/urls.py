"""Census CSV files fetched from URLs, on the executors.

Each distinct URL is one row; rows are spread over tasks so URLs download
in parallel wherever the job's tasks run, never through the driver.  A
task streams a file line by line and emits Arrow batches of lines, so no
file has to fit in memory.  The result is the same line table
(``url, line_no, line``) that ``census_lines`` parses.

URLs can be fetched through a mirror: ``fetch_col`` names a column with the
address to download from while the rows stay labelled with the original
URL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LINE_SCHEMA = "{url} string, line_no bigint, line string"

# Lines per emitted Arrow batch.
BATCH_LINES = 10_000

# Seconds a connection or read may stall before the fetch task fails.
FETCH_TIMEOUT = 120.0


def _fetcher(url_col: str, batch_lines: int, timeout: float):
    """The per-partition fetch function.

    It is a closure with its imports inside, so Spark ships it to the
    Python workers by value: workers need pandas, not this package.
    Lines split at LF only (a trailing CR is dropped) and decode as UTF-8.
    A read that stalls longer than ``timeout`` seconds fails the task, which
    Spark then retries.
    """

    def fetch(batches):
        from urllib.request import urlopen

        import pandas

        def frame(url, numbers, texts):
            return pandas.DataFrame({url_col: url, "line_no": numbers, "line": texts})

        for pdf in batches:
            for url, address in zip(pdf[url_col], pdf["_fetch"]):
                numbers, texts = [], []
                with urlopen(address, timeout=timeout) as resp:
                    for n, raw in enumerate(resp, start=1):
                        numbers.append(n)
                        texts.append(raw.rstrip(b"\n").rstrip(b"\r").decode("utf-8", errors="replace"))
                        if len(texts) >= batch_lines:
                            yield frame(url, numbers, texts)
                            numbers, texts = [], []
                if texts:
                    yield frame(url, numbers, texts)

    return fetch


def fetch_lines(urls: DataFrame, url_col: str = "source_url", fetch_col: str | None = None,
                tasks: int | None = None, batch_lines: int = BATCH_LINES,
                timeout: float = FETCH_TIMEOUT) -> DataFrame:
    """The lines of every distinct URL in ``urls``: (url_col, line_no, line).

    ``tasks`` sets how many fetch tasks share the URLs (default: the
    cluster's default parallelism); the URL table is small, one row per
    file, and is hash-spread over exactly that many tasks.
    """
    fetch = F.col(fetch_col) if fetch_col else F.col(url_col)
    src = urls.select(F.col(url_col), fetch.alias("_fetch")).where(F.col(url_col).isNotNull())
    src = src.dropDuplicates([url_col])
    n = tasks or urls.sparkSession.sparkContext.defaultParallelism
    src = src.repartition(n, url_col)
    return src.mapInPandas(_fetcher(url_col, batch_lines, timeout), LINE_SCHEMA.format(url=url_col))
