"""Footnotes of observations.

An observation's ``footnotes`` field lists footnote numbers separated by
commas; the footnote table holds each number's text.  Some observations
point to numbers the table lacks.  ``observation_footnotes`` gives one row
per (observation, listed number) with the text, NULL for an unknown
number, so a data team can both print notes and find dangling references.

The footnote table is small and fixed; it is broadcast after a count
proves it small, so observations are never shuffled for the lookup.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from censusflow.operators.joins import broadcast_if_small

# Footnote tables hold a few hundred notes; far more than that is not a
# footnote table and is joined with a shuffle instead.
MAX_BROADCAST_FOOTNOTES = 100_000


def observation_footnotes(obs: DataFrame, footnotes: DataFrame) -> DataFrame:
    """Columns: country, city, city_type, sex, year, footnote_id bigint,
    footnote string (NULL when the number is not in ``footnotes``).

    Numbers are the comma-separated parts of ``footnotes`` with spaces
    trimmed; a part that is not a number is kept with a NULL footnote_id.
    Observations without footnotes give no rows.
    """
    listed = obs.where(F.col("footnotes").isNotNull() & (F.trim("footnotes") != "")).select(
        "country", "city", "city_type", "sex", "year",
        F.explode(F.split("footnotes", ",")).alias("_part"))
    listed = listed.where(F.trim("_part") != "").withColumn("footnote_id", F.trim("_part").try_cast("bigint"))
    notes = broadcast_if_small(footnotes.select("footnote_id", "footnote"), MAX_BROADCAST_FOOTNOTES)
    return listed.join(notes, on="footnote_id", how="left").select(
        "country", "city", "city_type", "sex", "year", "footnote_id", "footnote")
