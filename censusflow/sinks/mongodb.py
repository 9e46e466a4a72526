"""Reports written to a MongoDB collection, one document per row.

Uses the MongoDB Spark connector (format ``mongodb``), which must be on the
cluster's classpath.  Each report goes to a collection named after it;
``mode="overwrite"`` replaces the collection's documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def write_mongodb(df: DataFrame, uri: str, database: str, collection: str, mode: str = "overwrite",
                  options: dict[str, str] | None = None, fmt: str = "mongodb") -> None:
    """Write ``df`` to ``database.collection`` at ``uri``.

    ``options`` passes further connector settings (write concern, ...);
    ``fmt`` names the data source, for connectors registered otherwise.
    """
    (df.write.format(fmt).mode(mode)
        .options(**(options or {}))
        .option("connection.uri", uri)
        .option("database", database)
        .option("collection", collection)
        .save())
