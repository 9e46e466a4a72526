"""Removing passages that repeat within or across documents.

Two kinds of repeats count.  A whole line or paragraph that came before goes
unless it is only a short phrase.  Anywhere else, also inside a line or across
lines, every run of words that came before goes if it is long enough to be a
passage and not a common phrase.  Texts are compared word by word, without
regard to letter case of A to Z and white space.  The earliest occurrence
stays, by document id and then by position.

Comparing all runs of ``min_words`` words would take a row for each word.  So
documents first list anchors, short runs picked by their content alone such
that every long run holds one and picks the same one wherever it stands.  Long
runs are then compared only where another document has their anchor.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .lineage import written
from .words import split_words, word_numbers

MIN_WORDS = 25
MIN_LINE_WORDS = 5
_FACTOR = 0x9E3779B97F4A7C15
_INVERSE = pow(_FACTOR, -1, 2**64)
_MIX = np.uint64(0xBF58476D1CE4E5B9)
_NONE = np.zeros(0, np.int64)


def _digester(numbers: np.ndarray):
    """A function that gives one even number for each run of words, from sums over the text's beginnings."""
    n = len(numbers)
    powers, inverse = (np.cumprod(np.concatenate((np.ones(1, np.uint64), np.full(n, f, np.uint64)))) for f in (_FACTOR, _INVERSE))
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(numbers * powers[:n], dtype=np.uint64)))

    def digests(first: np.ndarray, end: np.ndarray) -> np.ndarray:
        found = (sums[end] - sums[first]) * inverse[first]
        found = (found ^ (found >> np.uint64(32))) * _MIX
        return ((found ^ (found >> np.uint64(29))) << np.uint64(1)).view(np.int64)

    return digests


def _lines(text: str, starts: np.ndarray, codes: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
    """First word and end of each line, and of each paragraph, with at least ``least`` words."""
    breaks = np.diff(np.searchsorted(np.flatnonzero(codes == 10), starts), prepend=-2)
    opens = [np.flatnonzero(breaks >= feeds) for feeds in (1, 2)]
    first, end = np.concatenate(opens), np.concatenate([np.append(o[1:], len(starts)) for o in opens])
    long = end - first >= least
    return first[long], end[long]


def _parts(text: str | None, min_words: int, min_line_words: int):
    """Of a text: the start of each word in characters; first word, end and digest of
    its lines and paragraphs, whose digests are odd; the same of its runs of
    ``min_words`` words; and the anchor of each run."""
    numbers = word_numbers(split_words(text))
    n = len(numbers)
    if not n:
        return _NONE, (_NONE,) * 3, (_NONE,) * 3, _NONE
    codes = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    inside = np.concatenate(([False], (codes != 32) & ((codes < 9) | (codes > 13))))
    starts = np.flatnonzero(inside[1:] & ~inside[:-1])
    digests = _digester(numbers)
    first, end = _lines(text, starts, codes, min_line_words)
    lines = first, end, digests(first, end) | 1
    if n < min_words:
        return starts, lines, (_NONE,) * 3, _NONE
    # An anchor is the smallest digest among a run's stretches of a third of its length.
    size = max(1, min_words // 3)
    at = np.arange(n - size + 1)
    anchors, reach, span = digests(at, at + size), 1, min_words - size + 1
    while reach < span:
        step = min(reach, span - reach)
        anchors = np.minimum(anchors[:-step], anchors[step:])
        reach += step
    at = np.arange(n - min_words + 1)
    return starts, lines, (at, at + min_words, digests(at, at + min_words)), anchors


def units(text: str | None, min_words: int = MIN_WORDS, min_line_words: int = MIN_LINE_WORDS) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Of a text's words: start in characters; of all that is compared in it: first word, end and digest."""
    starts, lines, runs, _ = _parts(text, min_words, min_line_words)
    return starts, *(np.concatenate(both) for both in zip(lines, runs))


def _covered(first: np.ndarray, end: np.ndarray, n: int) -> np.ndarray:
    """Whether each of ``n`` words, and the end after them, lies in one of the runs."""
    return np.cumsum(np.bincount(first, minlength=n + 1) - np.bincount(end, minlength=n + 1)) > 0


def cut(text: str | None, repeated: np.ndarray, min_words: int = MIN_WORDS, min_line_words: int = MIN_LINE_WORDS) -> tuple[str | None, list[dict]]:
    """The text without its repeated passages, and where they were.  A passage is
    repeated if its digest is in ``repeated`` or if it came earlier in the text
    without overlapping."""
    starts, first, end, digests = units(text, min_words, min_line_words)
    if not len(digests):
        return text, []
    _, earliest, same = np.unique(digests, return_index=True, return_inverse=True)
    again = first >= end[earliest[same]]
    if len(repeated):
        again |= np.isin(digests, repeated)
    if not again.any():
        return text, []
    edges = np.flatnonzero(np.diff(_covered(first[again], end[again], len(starts)), prepend=False))
    bounds = np.append(starts, len(text))
    kept, removed, at = [], [], 0
    for start, stop in bounds[edges].reshape(-1, 2).tolist():
        kept.append(text[at:start])
        removed.append({"start": start, "end": stop})
        at = stop
    return "".join([*kept, text[at:]]), removed


def _lister(min_words: int, min_line_words: int):
    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each document's different lines and anchors."""
        for batch in batches:
            found = []
            for text in batch.column(1).to_pylist():
                _, lines, _, anchors = _parts(text, min_words, min_line_words)
                found.append(np.unique(np.concatenate((lines[2], anchors[np.flatnonzero(np.diff(anchors, prepend=1))]))))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.list_(pa.int64()))], ["id", "digests"])

    return listed


def _chooser(min_words: int, min_line_words: int):
    def chosen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each document's runs to compare: those with a shared anchor that don't lie in
        repeated lines anyway."""
        for batch in batches:
            ids, found = [], []
            for one, text, shared in zip(batch.column(0).to_pylist(), batch.column(1), batch.column(2)):
                if one is None or not shared.is_valid:
                    continue
                known = shared.values.to_numpy()
                starts, (first, end, digests), runs, anchors = _parts(text.as_py(), min_words, min_line_words)
                again = np.isin(digests, known)
                new = np.concatenate(([0], np.cumsum(~_covered(first[again], end[again], len(starts)))))
                ids.append(one)
                found.append(np.unique(runs[2][np.isin(anchors, known) & (new[runs[1]] > new[runs[0]])]))
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(found, pa.list_(pa.int64()))], ["id", "digests"])

    return chosen


def _shared(listed: DataFrame) -> DataFrame:
    """``(id, digest, first)`` of the digests that several ids have; ``first`` is the smallest of these."""
    listed = listed.select("id", F.explode("digests").alias("digest"))
    first = listed.groupBy("digest").agg(F.min("id").alias("first"), F.max("id").alias("last")).where("first < last")
    return listed.join(first.select("digest", "first"), "digest")


def _cutter(min_words: int, min_line_words: int):
    @F.pandas_udf("text string, removed array<struct<start: int, end: int>>")
    def cutter(batches: Iterator[tuple[pd.Series, pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        for texts, *repeated in batches:
            known = (np.concatenate([_NONE, *(r for r in both if r is not None)]) for both in zip(*repeated))
            yield pd.DataFrame([cut(t, r, min_words, min_line_words) for t, r in zip(texts, known)], columns=["text", "removed"])

    return cutter


def without_repeats(documents: DataFrame, *, doc_id: str = "doc_id", text: str = "text", removed: str = "removed",
                    min_words: int = MIN_WORDS, min_line_words: int = MIN_LINE_WORDS) -> DataFrame:
    """``documents`` with repeated passages cut from ``text``, and a column
    ``removed`` with their spans: ``start`` and ``end`` in characters of the
    original text.

    Whole lines and paragraphs go from ``min_line_words`` words on, other
    passages from ``min_words`` words on.

    All rows and other columns stay (a column named ``removed`` is replaced); a
    document of which nothing is left has an empty text.  Null texts stay null.
    Rows with the same id count as one document for the ranking, so the id's
    first passage stays in each of them.  In a row without an id only what
    repeats within the row is removed, and no other document is compared with it.
    """
    source = documents.select(F.col(doc_id).cast("long").alias("id"), F.col(text).alias("text")).where("id is not null")
    listed = written(source.mapInArrow(_lister(min_words, min_line_words), "id long, digests array<long>"))
    # Anchors matter in every document that has them, lines only in later ones.
    shared = (_shared(listed).where("digest % 2 = 0 or id > first")
              .groupBy("id").agg(F.collect_set("digest").alias("shared")))
    # Other columns travel in one struct, so that none can clash with the helpers.
    others = [c for c in documents.columns if c not in (text, removed)]
    rows = documents.select(F.struct(*(F.col(c) for c in others)).alias("row"), F.col(doc_id).cast("long").alias("id"), F.col(text).alias("text"))
    marked = rows.join(shared, "id", "left")
    # The runs are chosen from the same columns that the last step reads, so that
    # Spark deals the texts out once for both.
    chosen = marked.select("id", "text", "shared", "row").mapInArrow(_chooser(min_words, min_line_words), "id long, digests array<long>")
    later = _shared(chosen).where("id > first").groupBy("id").agg(F.collect_set("digest").alias("repeated"))
    parts = marked.join(later, "id", "left").withColumn("cut", _cutter(min_words, min_line_words)("text", "shared", "repeated"))
    columns = [F.col("cut.text").alias(c) if c == text else F.col("row")[c].alias(c) for c in documents.columns if c != removed]
    return parts.select(*columns, F.col("cut.removed").alias(removed))
