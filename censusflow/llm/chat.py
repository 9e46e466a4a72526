r"""Conversations for training, from trees of replies.

Every path from a first message to a last one is a branch.  The best branches
of each conversation are written with a template that marks turns:

    <|im_start|>role
    text<|im_end|>

Control strings inside a text get a backslash after their ``<``, and lose it
when the conversation is read back, so no text can open or close a turn.  Line
feeds and backslashes in a role are written with a backslash too.  The loss mask covers the texts of the assistant and nothing else.
"""

from __future__ import annotations

import re

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .lineage import written

START, END = "<|im_start|>", "<|im_end|>\n"
TRAINED_ROLE = "assistant"
_TURNS = "array<struct<role: string, text: string>>"
_FORMATTED = "formatted string, loss array<struct<start: int, end: int>>"


def escaped(text: str) -> str:
    return re.sub(r"<(\\*)\|", r"<\\\1|", text)


def unescaped(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def _on_one_line(role: str) -> str:
    return role.replace("\\", r"\\").replace("\n", r"\n")


def _from_one_line(role: str) -> str:
    return re.sub(r"\\(.)", lambda found: "\n" if found[1] == "n" else found[1], role)


def formatted(turns: list[tuple[str | None, str | None]]) -> tuple[str, list[dict]]:
    """The formatted conversation and the spans under the loss mask, in characters."""
    parts, loss, at = [], [], 0
    for role, text in turns:
        head = f"{START}{_on_one_line(escaped(role or ''))}\n"
        body = escaped(text or "")
        if role == TRAINED_ROLE:
            loss.append({"start": at + len(head), "end": at + len(head) + len(body)})
        parts += [head, body, END]
        at += len(head) + len(body) + len(END)
    return "".join(parts), loss


def read_back(conversation: str) -> list[tuple[str, str]]:
    """Role and text of each turn of a formatted conversation."""
    turns = (turn.partition("\n") for turn in conversation.removesuffix(END).split(END + START)) if conversation else ()
    return [(unescaped(_from_one_line(role.removeprefix(START))), unescaped(text)) for role, _, text in turns]


def best_branches(messages: DataFrame, branches: int = 1) -> DataFrame:
    """``(conversation, leaf, branch, position, role, text)`` of each conversation's best branches.

    ``messages`` has ``conversation``, ``message``, ``parent`` (null for a first
    message), ``role``, ``text`` and ``score``.  Messages with the same number in a
    conversation count once, as the smallest of them by these columns.  Branches rank by mean score, then by the number of their
    last message; a null score counts as 0.  A parent that isn't there counts as
    none.  Messages whose parents form a circle belong to no branch, and neither do
    messages without a number.  Those with a null conversation form one conversation.

    Each round joins the table of steps to itself and doubles their length, so a
    chain of thousands of replies takes about a dozen rounds.  Every round's
    result is written, so the plan doesn't grow with them."""
    # In a struct, null equals null when joined.
    messages = messages.where("message is not null").withColumn("conversation", F.struct(F.col("conversation").alias("key")))
    messages = written(messages.groupBy("conversation", "message").agg(F.min(F.struct("parent", "role", "text", "score")).alias("one")).select("conversation", "message", "one.*"))
    known = messages.select("conversation", F.col("message").alias("parent"))
    nodes = messages.select("conversation", "message", "parent", F.coalesce("score", F.lit(0.0)).cast("double").alias("score"))
    rooted = nodes.join(known.withColumn("there", F.lit(True)), ["conversation", "parent"], "left")
    first = written(rooted.select("conversation", "message", F.when(F.col("there"), F.col("parent")).alias("up"), F.lit(1).alias("n"), F.col("score").alias("total")))
    longest = first.count()
    # Steps that have reached a first message are done; only the others go on.
    done, steps = first.where("up is null"), [first.where("up is not null")]
    while 2 ** (len(steps) - 1) <= longest and not steps[-1].isEmpty():
        above = done.unionByName(steps[-1]).select("conversation", F.col("message").alias("up"), F.col("up").alias("next"), F.col("n").alias("more"), F.col("total").alias("further"))
        further = written(steps[-1].join(above, ["conversation", "up"]).select(
            "conversation", "message", F.col("next").alias("up"), (F.col("n") + F.col("more")).alias("n"), (F.col("total") + F.col("further")).alias("total")))
        done = done.unionByName(further.where("up is null"))
        steps.append(further.where("up is not null"))

    replied = first.where("up is not null").select("conversation", F.col("up").alias("message")).distinct()
    leaves = done.join(replied, ["conversation", "message"], "left_anti")
    order = Window.partitionBy("conversation").orderBy((F.col("total") / F.col("n")).desc(), "message")
    paths = (leaves.withColumn("branch", F.row_number().over(order)).where(F.col("branch") <= branches)
             .select("conversation", F.col("message").alias("leaf"), "branch", "message", (F.col("n") - 1).alias("position")))
    for k, step in enumerate(steps[:-1]):
        ups = step.select("conversation", "message", "up")
        paths = written(paths)
        paths = paths.unionByName(paths.join(ups, ["conversation", "message"]).select(
            "conversation", "leaf", "branch", F.col("up").alias("message"), (F.col("position") - 2**k).alias("position")))
    return (paths.join(messages.select("conversation", "message", "role", "text"), ["conversation", "message"]).drop("message")
            .withColumn("conversation", F.col("conversation.key")))


def conversations(messages: DataFrame, branches: int = 1) -> DataFrame:
    """One row for each of the best branches: ``conversation``, ``branch``,
    ``formatted`` and ``loss`` (spans of ``start`` and ``end`` in characters).

    A null role or text counts as empty."""
    @F.pandas_udf(_FORMATTED)
    def written_out(turns: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([formatted([(t["role"], t["text"]) for t in one]) for one in turns], columns=["formatted", "loss"])

    turns = F.transform(F.sort_array(F.collect_list(F.struct("position", "role", "text"))), lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text")))
    grouped = best_branches(messages, branches).groupBy("conversation", "leaf", "branch").agg(turns.alias("turns"))
    return grouped.withColumn("out", written_out("turns")).select("conversation", "branch", "out.*")


def turns_of(conversation: Column | str) -> Column:
    """The turns of a formatted conversation, read back, as role and text; none for null."""
    @F.pandas_udf(_TURNS)
    def turns(conversations: pd.Series) -> pd.Series:
        return pd.Series([[{"role": r, "text": t} for r, t in read_back(c or "")] for c in conversations])

    return turns(conversation)


def loss_text(conversation: Column | str, loss: Column | str) -> Column:
    """All text under the loss mask, unescaped, with nothing between."""
    @F.pandas_udf("string")
    def learnt(conversations: pd.Series, spans: pd.Series) -> pd.Series:
        return pd.Series(["".join(unescaped(c[s["start"]:s["end"]]) for s in own) for c, own in zip(conversations, spans)], dtype=object)

    return learnt(conversation, loss)
