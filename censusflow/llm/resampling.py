"""Drawing the documents that resemble a target collection.

Every run of up to ``longest`` words is a feature, and a hash puts it into one
of a fixed number of buckets.  A bucket's gain tells how much more frequent it
is in the target than in the documents; a document's weight is the sum of the
gains of its features.  With Gumbel noise on top, the highest scores are a
sample without replacement in which each document's chance follows its weight.

Words come from an untrained pre-tokeniser, which splits the text with A to Z
in lower case by a pattern and gives their offsets.  A feature is the stretch
from one word's start to another one's end, with one space between words.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from math import floor, log
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Regex
from tokenizers.pre_tokenizers import Split

from ..operators.ranking import numbered_in_order
from .lineage import written

BUCKETS = 10_000
_NOT_IN_WORDS = r"\x00-\x2F\x3A-\x60\x7B-\x7F"  # ASCII without digits and small letters
_GAP = re.compile(f"[{_NOT_IN_WORDS}]+")
_PIECE = 50_000  # characters that are split at once
_KEPT_WORDS = 200_000


def word_spans(text: str) -> Iterator[list[tuple[int, int]]]:
    """Start and end of each word of a lower-case text, in lists for a piece each.

    Pieces end between words, so a text of any length is split as a whole."""
    split = Split(Regex(f"[^{_NOT_IN_WORDS}]+"), behavior="removed", invert=True)
    at = 0
    while at < len(text):
        gap = _GAP.search(text, at + _PIECE)
        end = gap.start() if gap else len(text)
        yield [(at + start, at + stop) for _, (start, stop) in split.pre_tokenize_str(text[at:end])]
        at = end


class _BucketOf(dict):
    """The bucket of each feature; those of short features are kept."""

    def __init__(self, buckets: int):
        self.buckets = buckets

    def __missing__(self, feature: str) -> int:
        bucket = crc32(feature.encode()) % self.buckets
        if len(feature) <= 32:
            if len(self) >= _KEPT_WORDS:
                self.clear()
            self[feature] = bucket
        return bucket


def feature_buckets(text: str | None, longest: int, bucket_of: _BucketOf) -> tuple[int, list[int]]:
    """The number of words of a text, and the bucket of each of its features."""
    lowered = (text or "").encode().lower().decode()
    words, found, before = 0, [], []
    for spans in word_spans(lowered):
        words += len(spans)
        found += [bucket_of[lowered[a:b]] for a, b in spans]
        run = before + spans  # runs of words may begin in the piece before
        for size in range(2, longest + 1):
            first = max(0, len(before) - size + 1)
            found += [bucket_of[_GAP.sub(" ", lowered[a:b])] for (a, _), (_, b) in zip(run[first:], run[first + size - 1:])]
        before = run[len(run) - longest + 1:] if longest > 1 else []
    return words, found


def _featured(rows: DataFrame, text: str, longest: int, buckets: int) -> DataFrame:
    """``rows`` with ``n_words``, ``n_features`` and ``features``, the buckets as packed numbers."""
    packed = "<u2" if buckets <= 2**16 else "<u4"

    @F.pandas_udf("n_words long, n_features long, features binary")
    def features(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        bucket_of = _BucketOf(buckets)
        for batch in batches:
            out = [feature_buckets(t, longest, bucket_of) for t in batch]
            yield pd.DataFrame({"n_words": [n for n, _ in out], "n_features": [len(f) for _, f in out],
                                "features": [np.array(f, packed).tobytes() for _, f in out]})

    return rows.withColumn("found", features(text)).select("*", "found.*").drop("found", text)


def _histogram(featured: DataFrame, buckets: int) -> np.ndarray:
    """How many features each bucket has.  Tasks add up their own rows first, and
    at most one number for each bucket reaches the driver."""
    packed = "<u2" if buckets <= 2**16 else "<u4"

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for one in batch.column(0):
                total += np.bincount(np.frombuffer(one.as_buffer(), packed), minlength=buckets)
        some = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(total[some])], ["bucket", "n"])

    out = np.zeros(buckets, np.int64)
    for bucket, n in featured.select("features").mapInArrow(counted, "bucket long, n long").groupBy("bucket").agg(F.sum("n")).collect():
        out[bucket] = n
    return out


def gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Each bucket's gain in thousandths, from the histograms of both collections;
    every bucket counts once more than it occurs."""
    buckets, s_all, t_all = len(source), int(source.sum()), int(target.sum())
    return np.array([floor(1000 * log(float((t + 1) * (s_all + buckets)) / float((s + 1) * (t_all + buckets))))
                     for s, t in zip(source.tolist(), target.tolist())], np.int64)


def noise(doc_id: Column, seed: int) -> Column:
    """Gumbel noise in thousandths, fixed by seed and id."""
    draw = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))), 256), 1, 8), 16, 10)
    return F.floor(-1000.0 * F.log(-F.log((draw.cast("double") + 0.5) / 4294967296.0)))


def importance_ranks(documents: DataFrame, target: DataFrame, *, doc_id: str = "doc_id", text: str = "text", longest: int = 1,
                     buckets: int = BUCKETS, percent: int = 10, min_words: int = 20, seed: int = 2024) -> DataFrame:
    """One row for each document: ``doc_id``, ``n_words``, ``n_features``, ``weight``, ``score`` and ``rank``.

    ``rank`` counts from 1 over the drawn documents, ``percent`` of those with at
    least ``min_words`` words, and is null for others.  Equal scores go by id.
    ``target`` has its texts in a column of the same name.  Null and empty texts
    have no features and weigh 0.  Repeated rows are documents of their own; a
    null id counts as an empty one."""
    # Written, since both the histogram and the weights read it.
    rows = written(_featured(documents.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")), "text", longest, buckets))
    gain = gains(_histogram(rows, buckets), _histogram(_featured(target.select(F.col(text).alias("text")), "text", longest, buckets), buckets))
    packed = "<u2" if buckets <= 2**16 else "<u4"

    @F.pandas_udf("long")
    def weighed(features: pd.Series) -> pd.Series:
        return pd.Series([int(gain[np.frombuffer(f, packed)].sum()) for f in features], dtype="int64")

    scored = rows.select("doc_id", "n_words", "n_features", weighed("features").alias("weight"))
    scored = scored.withColumn("score", F.col("weight") + noise(F.col("doc_id"), seed)).withColumn("short", F.col("n_words") < min_words)
    ranked = numbered_in_order(scored, F.col("short"), F.col("score").desc(), F.col("doc_id"), name="rank")
    drawn = ranked.where("not short").count() * percent // 100
    return ranked.withColumn("rank", F.when(F.col("rank") <= drawn, F.col("rank"))).drop("short")


def resampled(documents: DataFrame, target: DataFrame, *, doc_id: str = "doc_id", **options) -> DataFrame:
    """The drawn documents with all their columns; options are those of ``importance_ranks``.

    If an id has several rows and one is drawn, all of them come."""
    drawn = importance_ranks(documents, target, doc_id=doc_id, **options).where("rank is not null").select(F.col("doc_id").alias("drawn_id"))
    return documents.join(drawn, documents[doc_id].eqNullSafe(drawn["drawn_id"]), "left_semi")
