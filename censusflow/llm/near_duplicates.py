"""Groups of near-duplicate documents.

Two documents are linked if their sets of word shingles have a Jaccard
similarity of at least a given percentage; a group is what links connect.

MinHash signatures find the candidates.  Each document is posted under the
(coordinate, value) pairs of its signature, and two documents are candidates
if they collide on as many coordinates as linked documents do with near
certainty.  Only the rarest pairs of each document are posted: documents that
collide often enough share one of these.  Every candidate is then confirmed on
the full shingle sets.

Large groups stay linear.  Documents with equal sets count once.  Each posting
list is first compared with two of its documents only, which joins most of a
large group of near copies; after that only documents of different groups are
compared, in blocks, however long the list is, by a second signature that tells
documents just short of the similarity from linked ones: the shingles fall into
bins, and each bin keeps its smallest.  Bins that differ each hold a shingle that
only one of the two documents has, which bounds their number for linked ones.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from math import comb

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .components import components
from .lineage import written
from .words import shingle_numbers, split_words, word_numbers

COORDINATES = 48
BINS = 512  # bins of the second signature, one byte each
_HUBS = 3  # documents that each is first compared with
_BROADCAST_IDS = 2_000_000  # 16 MB
_BLOCK = 1024  # documents of one posting list that a task compares with as many others


def least_matches(percent: int, coordinates: int = COORDINATES, missed: float = 1e-4) -> int:
    """The most collisions to ask for so that two documents of this similarity
    fall short of them with a probability of at most ``missed``."""
    p, below = percent / 100, 0.0
    for n in range(coordinates + 1):
        below += comb(coordinates, n) * p**n * (1 - p) ** (coordinates - n)
        if below > missed:
            return max(1, n)
    return coordinates


def _bins(shingles: np.ndarray) -> np.ndarray:
    """One byte of the smallest shingle in each bin, 0 for an empty bin; shingles come sorted."""
    bins = (shingles >> np.uint64(55)).astype(np.int64)  # the nine highest bits name one of 512
    first = np.flatnonzero(np.diff(bins, prepend=-1))
    out = np.zeros(BINS, np.uint8)
    out[bins[first]] = shingles[first] % np.uint64(255) + np.uint64(1)
    return out


def _may_be_similar(one: np.ndarray, size: int, others: np.ndarray, sizes: np.ndarray, percent: int) -> np.ndarray:
    """Which of the ``others`` can reach the similarity with ``one``, by their bins and numbers of shingles.

    Similar sets have few shingles that only one of them has, and no more bins can
    differ.  In long texts most bins hold several shingles; there, of the bins that
    are not empty in both, a share as large as the similarity agrees, give or take
    six standard deviations."""
    differ = np.count_nonzero(others != one, axis=1)
    may = (100 + percent) * differ <= (100 - percent) * (sizes + size)
    filled = np.count_nonzero(others[may] | one, axis=1)
    share = percent / 100
    may[may] = filled - differ[may] >= share * filled - 6 * np.sqrt(share * (1 - share) * filled)
    return may


def _signatures(shingle_words: int, coordinates: int):
    draw = np.random.default_rng(7)
    factors = draw.integers(0, 2**63, coordinates, np.uint64) * np.uint64(2) + np.uint64(1)
    offsets = draw.integers(0, 2**63, coordinates, np.uint64)

    def signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, sets, signatures, binned = [], [], [], []
            for text in batch.column(1).to_pylist():
                shingles = np.unique(shingle_numbers(word_numbers(split_words(text)), shingle_words))
                counts.append(len(shingles))
                sets.append(xxhash.xxh3_128_digest(shingles.tobytes()))
                least = np.full(coordinates, 2**64 - 1, np.uint64)
                with np.errstate(over="ignore"):
                    for at in range(0, len(shingles), 128):
                        part = shingles[at:at + 128, None] * factors + offsets
                        least = np.minimum(least, part.min(axis=0))
                signatures.append((least >> np.uint64(32)).astype(np.uint32).view(np.int32))
                binned.append(_bins(shingles).tobytes())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(counts, pa.int64()), pa.array(sets, pa.binary()), pa.array(signatures, pa.list_(pa.int32())), pa.array(binned, pa.binary())],
                ["id", "n_shingles", "set", "signature", "bins"])

    return signed


def _similar(percent: int, shingle_words: int):
    @F.pandas_udf("boolean")
    def similar(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        for left, right in batches:
            found, text, known = [], None, None
            for a, b in zip(left, right):
                if text is None or a != text:  # neighbours often share it
                    text, known = a, np.unique(shingle_numbers(word_numbers(split_words(a)), shingle_words))
                other = np.unique(shingle_numbers(word_numbers(split_words(b)), shingle_words))
                both = len(np.intersect1d(known, other, assume_unique=True))
                found.append(100 * both >= percent * (len(known) + len(other) - both))
            yield pd.Series(found, dtype=bool)

    return similar


def _matches(left: str, right: str, coordinates: int):
    """How many coordinates of two signatures agree."""
    return reduce(lambda x, y: x + y, ((F.col(left)[i] == F.col(right)[i]).cast("int") for i in range(coordinates)))


def _confirmed(pairs: DataFrame, documents: DataFrame, percent: int, shingle_words: int) -> DataFrame:
    """The pairs (a, b) whose full shingle sets are similar enough."""
    pairs = written(pairs.select("a", "b"))
    asked = written(pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct())
    if asked.count() <= _BROADCAST_IDS:  # only the texts asked for are shuffled, else all
        documents = documents.join(F.broadcast(asked), "id", "left_semi")
    texts = documents.select(F.col("id").alias("b"), F.col("text").alias("text_b"))
    other = documents.select(F.col("id").alias("a"), F.col("text").alias("text_a"))
    return (pairs.join(texts, "b").join(other, "a")
            .where(_similar(percent, shingle_words)("text_a", "text_b")).select("a", "b"))


def _collisions(percent: int):
    """Pairs of one cell's documents that are in different groups and may be similar."""
    def collide(cell: pa.Table) -> pa.Table:  # most cells are small, which makes pandas slow
        ids, groups, sizes, side = (cell[c].to_numpy() for c in ("id", "component", "n_shingles", "side"))
        bins = np.frombuffer(b"".join(cell["bins"].to_pylist()), np.uint8).reshape(len(ids), BINS)
        # A cell on the diagonal holds one block, others hold two.
        left, right = np.flatnonzero(side <= 0), np.flatnonzero(side != -1)
        out = []
        for i in left:
            # Sets of too different sizes can't be similar.
            near_size = 100 * np.minimum(sizes[right], sizes[i]) >= percent * np.maximum(sizes[right], sizes[i])
            others = right[near_size & (groups[right] != groups[i])]
            others = others[(ids[others] > ids[i])] if side[i] == 0 else others
            hits = others[_may_be_similar(bins[i], sizes[i], bins[others], sizes[others], percent)]
            out += [(min(ids[i], ids[j]), max(ids[i], ids[j])) for j in hits]
        return pa.table({"a": pa.array([a for a, _ in out], pa.int64()), "b": pa.array([b for _, b in out], pa.int64())})

    return collide


def near_duplicates(documents: DataFrame, *, doc_id: str = "doc_id", text: str = "text", shingle_words: int = 5,
                    percent: int = 80, coordinates: int = COORDINATES) -> DataFrame:
    """One row for each document: ``doc_id``, ``n_shingles`` (size of its shingle
    set), ``component_id`` (smallest id of its group, its own if alone) and
    ``kept`` (true for that smallest id).

    Ids are integers.  A document with fewer words than a shingle has one
    shingle, all its words.  One without words, or with a null text, has none
    and is alone.  Rows with the same id and set are one document and come back
    once; an id with different texts comes back once for each set size, in one
    group.  Rows without an id are left out, as no group can name them.  Other columns don't matter.
    """
    least = least_matches(percent, coordinates)
    source = documents.select(F.col(doc_id).cast("long").alias("id"), F.col(text).alias("text")).where("id is not null")
    signed = written(source.mapInArrow(_signatures(shingle_words, coordinates), "id long, n_shingles long, set binary, signature array<int>, bins binary"))
    filled = signed.where("n_shingles > 0")
    # One document stands for all with the same set.
    stands = written(filled.groupBy("set").agg(F.min(F.struct("id", "signature", "n_shingles", "bins")).alias("one")).select("set", "one.*"))
    signatures = stands.select("id", "signature")

    posted = written(_postings(signatures, least))
    # First each list against two of its documents: the one that shares most with
    # others, as the origin of many copies does, and a random one.
    hubs = posted.groupBy("token").agg(F.max(F.struct("shared", "id")).alias("central"), F.min(F.struct(F.xxhash64("token", "id").alias("draw"), "id")).alias("random"))
    hubs = hubs.select("token", F.explode(F.array("central.id", "random.id")).alias("a"))
    pairs = posted.join(hubs, "token").select("a", F.col("id").alias("b")).where("a != b").distinct()
    alike = _matches("signature_a", "signature_b", coordinates)
    best = F.slice(F.sort_array(F.collect_list(F.struct("alike", "a")), asc=False), 1, _HUBS)  # of two for each list at most
    pairs = (pairs.join(signatures.toDF("b", "signature_b"), "b").join(signatures.toDF("a", "signature_a"), "a")
             .withColumn("alike", alike).where(F.col("alike") >= least).groupBy("b").agg(best.alias("best"))
             .select(F.explode("best.a").alias("a"), "b"))
    groups = written(components(_confirmed(pairs, source, percent, shingle_words)))

    # Then what that hasn't joined within a list, all against all.
    known = written(posted.join(groups, posted["id"] == groups["node"], "left").select("token", "id", F.coalesce("component", "id").alias("component")))
    mixed = (known.groupBy("token").agg(F.count("*").alias("n"), F.min("component").alias("low"), F.max("component").alias("high"))
             .where("low != high").select("token", F.ceil(F.col("n") / _BLOCK).cast("int").alias("blocks")))
    block = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    cells = (known.join(mixed, "token").withColumn("block", block)
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .select("token", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"), "id", "component",
                     F.signum(F.col("block") - F.col("other")).cast("int").alias("side"))
             .join(stands.select("id", "n_shingles", "bins"), "id"))
    rest = cells.groupBy("token", "i", "j").applyInArrow(_collisions(percent), "a long, b long").distinct()
    more = _confirmed(rest, source, percent, shingle_words)

    classes = filled.select("id", "set").join(stands.select("set", F.col("id").alias("first")), "set").select("id", "first")
    # An id with several texts ties their sets together.
    several = classes.groupBy("id").agg(F.min("first").alias("a"), F.max("first").alias("high")).where("a != high").select("id", "a")
    ties = classes.join(several, "id").select("a", F.col("first").alias("b"))
    groups = components(groups.toDF("a", "b").unionByName(more).unionByName(ties))
    grouped = (classes.join(groups, classes["first"] == groups["node"], "left")
               .groupBy("id").agg(F.min(F.coalesce("component", "first")).alias("component")))
    return (signed.select("id", "n_shingles").distinct().join(grouped, "id", "left")
            .select(F.col("id").alias("doc_id"), "n_shingles", F.coalesce("component", "id").alias("component_id"))
            .withColumn("kept", F.col("doc_id") == F.col("component_id")))


def _postings(signatures: DataFrame, least: int) -> DataFrame:
    """``(token, id, shared)``: the rarest (coordinate, value) pairs of each document,
    and how many documents have each of all its pairs, added up.

    Documents that collide ``least`` times share one of all but the last
    ``least - 1`` pairs of either, in an order that is the same for all: here
    from rare to frequent.  Pairs that only one document has need no list."""
    tokens = signatures.select("id", F.posexplode("signature").alias("coordinate", "value")).select(
        "id", (F.shiftleft(F.col("coordinate").cast("long"), 32) + F.col("value")).alias("token"))
    shared = tokens.groupBy("token").agg(F.count("*").alias("n")).where("n > 1")
    ranked = tokens.join(shared, "token").groupBy("id").agg(F.sort_array(F.collect_list(F.struct("n", "token"))).alias("ranked"))
    return (ranked.where(F.size("ranked") >= least)
            .select("id", F.aggregate("ranked", F.lit(0).cast("long"), lambda total, one: total + one["n"]).alias("shared"),
                    F.explode(F.expr(f"slice(ranked, 1, size(ranked) - {least - 1})")).alias("one"))
            .select("one.token", "id", "shared"))
