"""The trie of shared conversation beginnings.

Conversations that begin with the same turns share the nodes for them, as a
model that caches what it has read shares their cost.  Sorted conversations are
cut into blocks.  In a block, an index holds for each turn at each position the
set of conversations that have it there, one bit each.  Walking down from the
root, a node's set and one entry of the index give the set of a child; its
lowest bit is the smallest conversation, its number of bits the conversations
that pass, and those that end there come in order.

Nodes of different blocks that stand for the same turns are then added up.
What a node's whole subtree sums up to is added up in each block, where every
node counts in the one block that has its smallest conversation.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .lineage import written

BLOCK_CONVERSATIONS = 1024
BLOCK_TURNS = 100_000  # a longer conversation is a block of its own
_NODES = "block long, place long, above long, path binary, depth long, first long, members long, size long, childless boolean, ends string"
_SUMS = "path binary, depth long, conv_id long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved long"

Conversation = tuple[int, list[bytes], list[int]]  # id, digest and length of each turn


def block_nodes(conversations: list[Conversation]) -> list[tuple]:
    """The nodes of one block, each before its children; conversations come by id."""
    have: dict[tuple[int, bytes], int] = defaultdict(int)
    end_at: dict[int, int] = defaultdict(int)
    for i, (_, turns, _) in enumerate(conversations):
        for position, turn in enumerate(turns):
            have[position, turn] |= 1 << i
        end_at[len(turns)] |= 1 << i

    def lowest(members: int) -> int:
        return (members & -members).bit_length() - 1

    out = []
    waiting = [((1 << len(conversations)) - 1, 0, -1, b"")]
    while waiting:
        members, depth, above, path = waiting.pop()
        first = lowest(members)
        place, ended, ends = len(out), members & end_at[depth], []
        going = members ^ ended
        while ended:
            ends.append(conversations[lowest(ended)][0])
            ended &= ended - 1
        out.append((conversations[0][0], place, above, path, depth, conversations[first][0], members.bit_count(),
                    conversations[first][2][depth - 1] if depth else 0, not going, ",".join(map(str, ends)) or None))
        while going:
            turn = conversations[lowest(going)][1][depth]
            child = going & have[depth, turn]
            waiting.append((child, depth + 1, place, xxhash.xxh3_128_digest(path + turn)))
            going ^= child
    return out


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[list[Conversation]]:
    """Whole conversations from sorted turns, in blocks of bounded size."""
    block: list[Conversation] = []
    turns = 0
    for batch in batches:
        for conversation, digest, size in zip(*(column.to_pylist() for column in batch.columns)):
            if not block or block[-1][0] != conversation:
                if len(block) >= BLOCK_CONVERSATIONS or turns >= BLOCK_TURNS:
                    yield block
                    block, turns = [], 0
                block.append((conversation, [], []))
            if digest is not None:
                block[-1][1].append(digest)
                block[-1][2].append(size)
                turns += 1
    if block:
        yield block


def _local_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema([("block", pa.int64()), ("place", pa.int64()), ("above", pa.int64()), ("path", pa.binary()), ("depth", pa.int64()), ("first", pa.int64()),
                        ("members", pa.int64()), ("size", pa.int64()), ("childless", pa.bool_()), ("ends", pa.string())])
    for block in _blocks(batches):
        nodes = block_nodes(block)
        for at in range(0, len(nodes), 10_000):
            yield pa.RecordBatch.from_arrays([pa.array(column, field.type) for column, field in zip(zip(*nodes[at:at + 10_000]), schema)], schema=schema)


def _summed_up(nodes: pd.DataFrame) -> pd.DataFrame:
    """What each node of a block adds to its own sums and to those of the nodes above."""
    nodes = nodes.sort_values("place", ignore_index=True)
    own = nodes["first"] == nodes["conv_id"]
    above = nodes["above"].tolist()
    children = [0] * len(nodes)
    leaves = (own & nodes["leaf"]).astype("int64").tolist()
    saved = (own * (nodes["n_convs"] - 1) * nodes["size"]).tolist()
    for i in range(len(nodes) - 1, 0, -1):  # children come after the node above
        up = above[i]
        leaves[up] += leaves[i]
        saved[up] += saved[i]
    for up, counts in zip(above[1:], own[1:]):
        children[up] += int(counts)
    ids = nodes["conv_id"].tolist()
    parents = pd.Series([None if up < 0 else ids[up] for up in above], dtype="Int64")
    return pd.DataFrame({"path": nodes["path"], "depth": nodes["depth"], "conv_id": nodes["conv_id"], "parent_conv_id": parents, "n_convs": nodes["n_convs"],
                         "n_children": children, "n_leaves": leaves, "saved": saved})


def _ends_hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One digest for each path, from sorted parts of its list."""
    path, digest = None, None

    def done() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([path], pa.binary()), pa.array([digest.hexdigest()])], ["path", "ends_sha256"])

    for batch in batches:
        for own, ends in zip(batch.column(0), batch.column(1)):
            own = own.as_py()
            if own == path:
                digest.update(b",")
            else:
                if digest:
                    yield done()
                path, digest = own, hashlib.sha256()
            digest.update(ends.as_buffer())
    if digest:
        yield done()


def prefix_trie(turns: DataFrame, *, conversation: str = "conv_id", position: str = "position", role: str = "role", text: str = "text") -> DataFrame:
    """One row for each node, a different sequence of first turns, from the root without any.

    ``conv_id``: the smallest conversation that begins so; with ``depth``, the
    number of turns, it names the node.  ``parent_conv_id``: that of the node
    above, null for the root.  ``n_convs``: conversations that begin so.
    ``n_children``; ``n_leaves``: nodes without children in the subtree.
    ``saved``: characters that needn't be read again in the subtree, as every text
    is read once for all who share it.  ``ends_sha256``: digest of the comma-joined
    ids of the conversations that end there, smallest first.

    Turns are ordered by ``position``, equal positions by a digest of the turn.  A
    null role or text counts as empty.  A row without a position stands for no
    turn, only for its conversation.  Repeated rows are repeated turns.  Rows without a conversation are
    left out, as no node could be named after them.  An empty table has no nodes."""
    role_, text_ = F.coalesce(role, F.lit("")), F.coalesce(text, F.lit(""))
    digest = F.unhex(F.md5(F.concat(F.length(role_).cast("string"), F.lit(":"), role_, text_)))
    said = turns.where(F.col(conversation).isNotNull()).select(
        F.col(conversation).cast("long").alias("conversation"), F.col(position).alias("position"),
        F.when(F.col(position).isNotNull(), digest).alias("turn"), F.length(text_).cast("long").alias("size"))
    ordered = said.repartitionByRange("conversation").sortWithinPartitions("conversation", "position", "turn")
    local = written(ordered.select("conversation", "turn", "size").mapInArrow(_local_nodes, _NODES))

    # A path has at most one row for each block.
    same = Window.partitionBy("path")
    nodes = local.drop("ends").withColumns({"conv_id": F.min("first").over(same), "n_convs": F.sum("members").over(same), "leaf": F.every("childless").over(same)})
    totals = nodes.groupBy("block").applyInPandas(_summed_up, _SUMS).groupBy("path").agg(
        *(F.first(c).alias(c) for c in ("conv_id", "depth", "parent_conv_id", "n_convs")), *(F.sum(c).alias(c) for c in ("n_children", "n_leaves", "saved")))
    ends = (local.where("ends is not null").select("path", "block", "ends").repartition("path").sortWithinPartitions("path", "block")
            .select("path", "ends").mapInArrow(_ends_hashed, "path binary, ends_sha256 string"))
    return totals.join(ends, "path", "left").drop("path").withColumn("ends_sha256", F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)))
