"""Document fingerprints: bottom-k sketches of word shingles.

A sketch is the ``k`` smallest different hashes of a text's shingles, in
ascending order.  The sketch of several parts together follows from theirs, and
two sketches tell how alike their texts are, how much of one is in the other,
and how many different shingles there are.  Everything is a Spark expression.
A text with fewer words than a shingle has one shingle, all its words; without
words, or null, it has an empty sketch.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SIZE = 128
SHINGLE_WORDS = 5
_RANGE = float(2**63)


def _bound(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` names it."""
    return F.transform(F.array(value), use)[0]


def sketch(text: Column, size: int = SIZE, shingle_words: int = SHINGLE_WORDS) -> Column:
    """The sketch of a whole text as an array of long."""
    words = F.filter(F.split(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+"), lambda word: word != "")

    def hashes(found: Column) -> Column:
        last = F.greatest(F.size(found) - shingle_words + 1, F.lit(1))
        return F.transform(F.sequence(F.lit(1), last), lambda i: F.shiftrightunsigned(F.xxhash64(F.slice(found, i, shingle_words)), 1))

    return _bound(words, lambda found: F.when(F.size(found) == 0, F.array().cast("array<bigint>")).otherwise(
        F.slice(F.sort_array(F.array_distinct(hashes(found))), 1, size)))


def merged(a: Column, b: Column, size: int = SIZE) -> Column:
    """The sketch of two parts together, from theirs."""
    return F.slice(F.sort_array(F.array_union(a, b)), 1, size)


def distinct_shingles(a: Column, size: int = SIZE) -> Column:
    """How many different shingles a text has: exact below ``size``, else an estimate."""
    return F.when(F.size(a) < size, F.size(a).cast("double")).otherwise((size - 1) * _RANGE / F.element_at(a, -1))


def resemblance(a: Column, b: Column, size: int = SIZE) -> Column:
    """Shared shingles over all shingles of two texts, from 0 to 1; 1 for two empty texts."""
    def share(both: Column) -> Column:
        return F.when(F.size(both) == 0, 1.0).otherwise(F.size(F.array_intersect(both, F.array_intersect(a, b))) / F.size(both))

    return _bound(merged(a, b, size), share)


def containment(a: Column, b: Column, size: int = SIZE) -> Column:
    """The share of the first text's shingles that the second has too, from 0 to 1; 1 if the first is empty."""
    shared = resemblance(a, b, size) * distinct_shingles(merged(a, b, size), size)
    return F.when(F.size(a) == 0, 1.0).otherwise(F.least(F.lit(1.0), shared / distinct_shingles(a, size)))


def as_text(a: Column) -> Column:
    """A sketch as a string, 16 hex digits for each hash."""
    return F.array_join(F.transform(a, lambda x: F.lpad(F.hex(x), 16, "0")), "")
