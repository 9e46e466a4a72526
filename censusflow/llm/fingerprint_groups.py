"""Groups of documents whose SimHash fingerprints differ in a few bits.

A document's fingerprint has 64 bits, each the majority among the hashes of its
word shingles.  Fingerprints that differ in at most ``bits`` bits are linked; a
group is what links connect.

Linked fingerprints are found with a hierarchical index.  Its upper levels are
masked bit patterns: of ``bits`` + 1 separate masks, two linked fingerprints
agree on at least one, so each fingerprint goes to one cell for each mask, and
linked ones meet.  Cells with too many members are split by further masks on
the bits that are still free, which no group of copies can withstand: few free
bits leave few different fingerprints.  In a cell, fingerprints are sorted by
their rank in Gray order, where neighbours differ in few bits.  Neighbours
share a node with the bits they agree on, and these nodes share larger ones.
A search adds up the differences on its way down and leaves out every node
where they exceed the limit.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil, log2

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.joins import broadcast_if_small
from .components import components
from .lineage import written
from .words import split_words

BITS = 2
CELL = 4096  # members of a cell at most
_FANOUT = 16  # members of a node, and nodes of a larger one
_HOT = 10_000  # a fingerprint is hot if more than one in so many documents has it


def fingerprint(text: str | None, shingle_words: int = 3, seed: int = 42) -> int:
    """The SimHash of all shingles of a text, repeated ones included, by XXH64.

    A text with fewer words than a shingle has one shingle, all its words; one
    without words has fingerprint 0."""
    words = split_words(text)
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    size = min(shingle_words, len(words))
    starts = np.concatenate([[0], ends[:len(words) - size] + 1]).tolist()
    ones = np.zeros(64, np.int64)
    stretches = list(zip(starts, ends[size - 1:].tolist()))
    for at in range(0, len(stretches), 8192):
        hashes = np.array([xxhash.xxh64_intdigest(joined[a:b], seed) for a, b in stretches[at:at + 8192]], ">u8")
        ones += np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(stretches)).tobytes(), "big")


def _fingerprints(shingle_words: int):
    def signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([fingerprint(t.as_py(), shingle_words) for t in batch.column(1)], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found.view(np.int64))], ["id", "fingerprint"])

    return signed


def gray_rank(fingerprints: np.ndarray) -> np.ndarray:
    """The places of fingerprints in Gray order, where each code differs from the next in one bit."""
    rank = fingerprints.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


class GrayIndex:
    """Fingerprints in Gray order, in nodes of shared bits."""

    def __init__(self, fingerprints: np.ndarray):
        self.order = np.argsort(gray_rank(fingerprints))
        self.sorted = fingerprints[self.order]
        # From the leaves up: bits that are 1, and bits that are 0, in all members.
        ones, zeros = self.sorted, ~self.sorted
        levels = [(ones, zeros)]
        while len(ones) > _FANOUT:
            first = np.arange(0, len(ones), _FANOUT)
            ones, zeros = np.bitwise_and.reduceat(ones, first), np.bitwise_and.reduceat(zeros, first)
            levels.append((ones, zeros))
        # A node keeps only the shared bits that the node above doesn't have.
        self.levels = []
        for depth, (ones, zeros) in enumerate(levels):
            mask = ones | zeros
            if depth + 1 < len(levels):
                above = np.bitwise_or(*levels[depth + 1])
                mask = mask & ~above[np.arange(len(ones)) // _FANOUT]
            self.levels.append((ones, mask))

    def near(self, queries: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
        """Every pair of a query and a member that differ in at most ``bits`` bits, as two arrays of places."""
        top = len(self.levels[-1][0])
        query, node = np.repeat(np.arange(len(queries)), top), np.tile(np.arange(top), len(queries))
        differ = np.zeros(len(query), np.uint8)
        for depth in range(len(self.levels) - 1, -1, -1):
            pattern, mask = self.levels[depth]
            differ = differ + np.bitwise_count((queries[query] ^ pattern[node]) & mask[node])
            kept = differ <= bits
            query, node, differ = query[kept], node[kept], differ[kept]
            if depth:  # on to the members
                size = len(self.levels[depth - 1][0])
                query, differ = np.repeat(query, _FANOUT), np.repeat(differ, _FANOUT)
                node = (node[:, None] * _FANOUT + np.arange(_FANOUT)).ravel()
                there = node < size
                query, node, differ = query[there], node[there], differ[there]
        return query, self.order[node]


def linked(fingerprints: np.ndarray, bits: int) -> np.ndarray:
    """For each fingerprint, the place of the first one in its group."""
    group = np.arange(len(fingerprints))
    index = GrayIndex(fingerprints)
    for at in range(0, len(fingerprints), 256):
        one, other = index.near(fingerprints[at:at + 256], bits)
        one = one + at
        while True:  # join groups until both ends of every link are in the same
            a, b = group[one], group[other]
            apart = a != b
            if not apart.any():
                break
            one, other, a, b = one[apart], other[apart], a[apart], b[apart]
            np.minimum.at(group, np.maximum(a, b), np.minimum(a, b))
            while (group != group[group]).any():
                group = group[group]
    return group


def _cell_links(bits: int):
    """Links that connect each group within a cell, one for each member but the first."""
    def links(cell: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        ids, prints = (np.concatenate(parts) for parts in zip(*cell))
        if len(ids) == 1:
            return ids[:0], ids[:0]
        group = linked(prints, bits)
        tied = np.flatnonzero(group != np.arange(len(ids)))
        return ids[group[tied]], ids[tied]

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cell, key = [], None
        for batch in batches:
            if not batch.num_rows:
                continue
            mask, pattern, ids, prints = (column.to_numpy() for column in batch.columns)
            starts = np.flatnonzero(np.concatenate([[True], (mask[1:] != mask[:-1]) | (pattern[1:] != pattern[:-1])]))
            out = []
            for start, end in zip(starts, [*starts[1:], len(ids)]):
                if key != (mask[start], pattern[start]):
                    if cell:
                        out.append(links(cell))
                    cell, key = [], (mask[start], pattern[start])
                cell.append((ids[start:end], prints[start:end].view(np.uint64)))
            yield _pairs(out)
        if cell:
            yield _pairs([links(cell)])

    return found


def _pairs(links: list[tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
    a, b = (np.concatenate(side) for side in zip(*links)) if links else (np.zeros(0, np.int64),) * 2
    return pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])


def _as_long(mask: int) -> int:
    return mask - 2**64 if mask >= 2**63 else mask


def further_masks(mask: int, parts: int, most: int = 64) -> list[int]:
    """``mask`` with one of ``parts`` separate shares of its free bits each, of ``most`` bits at most."""
    free = [1 << i for i in range(63, -1, -1) if not mask >> i & 1]
    return [mask | sum(free[i::parts][:most]) for i in range(parts)]


def _links(prints: DataFrame, bits: int, cell: int) -> DataFrame:
    """Links ``(a, b)`` between ids of different fingerprints that connect all groups."""
    spark = prints.sparkSession
    wanted = ceil(log2(max(2, prints.count() / (cell / 2))))
    masks = {0: further_masks(0, bits + 1, wanted)}
    cells = prints.select("id", "fingerprint", F.lit(0).cast("long").alias("mask"))
    done = None
    while True:
        split = spark.createDataFrame([(_as_long(old), [_as_long(m) for m in new]) for old, new in masks.items()], "mask long, further array<long>")
        cells = cells.join(F.broadcast(split), "mask").select("id", "fingerprint", F.explode("further").alias("mask"))
        cells = written(cells.withColumn("pattern", F.col("fingerprint").bitwiseAND(F.col("mask"))))
        sizes = cells.groupBy("mask", "pattern").agg(F.count("*").alias("n"))
        large = broadcast_if_small(sizes.where(F.col("n") > cell).select("mask", "pattern"))
        small = cells.join(large, ["mask", "pattern"], "left_anti").repartition("mask", "pattern").sortWithinPartitions("mask", "pattern")
        found = small.select("mask", "pattern", "id", "fingerprint").mapInArrow(_cell_links(bits), "a long, b long")
        done = found if done is None else done.unionByName(found)
        if large.isEmpty():
            return done
        cells = cells.join(large, ["mask", "pattern"], "left_semi").select("id", "fingerprint", "mask")
        masks = {m: further_masks(m, bits + 1) for new in masks.values() for m in new}


def fingerprint_groups(documents: DataFrame, *, doc_id: str = "doc_id", text: str = "text", shingle_words: int = 3, bits: int = BITS, cell: int = CELL) -> DataFrame:
    """One row for each document: ``doc_id``, ``fingerprint`` (a long that holds the 64
    bits) and ``component_id``, the smallest id of its group, its own if alone.

    Ids are integers.  Null texts and texts without words have fingerprint 0 and
    are linked like others.  Repeated rows come back as often as they are given.
    An id with several texts has a row for each.  ``cell`` is 16 at least.  Rows without an id are
    left out, as no group can name them.  Other columns don't matter."""
    source = documents.select(F.col(doc_id).cast("long").alias("id"), F.col(text).alias("text")).where("id is not null")
    signed = written(source.mapInArrow(_fingerprints(shingle_words), "id long, fingerprint long"))
    prints = written(signed.groupBy("fingerprint").agg(F.min("id").alias("id"), F.count("*").alias("n")))
    groups = components(_links(prints, bits, cell)).withColumnRenamed("node", "id")
    named = written(prints.join(groups, "id", "left").select("fingerprint", "n", F.coalesce("component", "id").alias("component_id")))
    # Fingerprints that many documents share are few, so all tasks may have them; the rest is shuffled.
    hot = F.col("n") * _HOT > signed.count()
    few = signed.join(F.broadcast(named.where(hot).drop("n")), "fingerprint", "left")
    rest = few.where("component_id is null").drop("component_id").join(named.where(~hot).drop("n"), "fingerprint")
    return few.where("component_id is not null").unionByName(rest).select(F.col("id").alias("doc_id"), "fingerprint", "component_id")
