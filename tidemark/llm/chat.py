"""Conversations for training, from trees of replies.

A message may have several replies, so a tree of messages holds one conversation for
each leaf: the path from the root to it.  Iterative self-joins find each message's
ancestors in steps that double, paths are ranked by the mean score of their messages,
and each chosen path is formatted as one text.

A turn is written as ``<|im_start|>role``, a line break, its text, ``<|im_end|>`` and a
line break.  Control strings inside roles and texts get a backslash behind their first
character (one more, if they have some there), so they can't be taken for marks, and
:func:`read_turns` gives back every turn as it was.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.text import stored

BEGIN, END = "<|im_start|>", "<|im_end|>"

#: Strings that tokenizers of chat models take for control tokens, without their first character.
_CONTROL = r"(\|im_start\|>|\|im_end\|>|\|endoftext\|>|/?s>|/?INST\]|</?SYS>>)"
_PLAIN = re.compile(r"([<\[])(\\*)" + _CONTROL)
_ESCAPED = re.compile(r"([<\[])\\(\\*)" + _CONTROL)
_TURN = re.compile(re.escape(BEGIN) + r"([^\n]*)\n(.*?)" + re.escape(END) + "\n", re.DOTALL)


def escape(text: str) -> str:
    return _PLAIN.sub(r"\1\\\2\3", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1\2\3", text)


def write_turns(turns: Iterable[tuple[str, str]]) -> tuple[str, list[tuple[int, int]]]:
    """The formatted text, and the places in it of what the assistant said: what training learns from."""
    parts, spans, at = [], [], 0
    for role, text in turns:
        head = BEGIN + escape(role.replace("\\", "\\\\").replace("\n", "\\n")) + "\n"
        body = escape(text)
        if role == "assistant":
            spans.append((at + len(head), at + len(head) + len(body)))
        parts += [head, body, END + "\n"]
        at += len(head) + len(body) + len(END) + 1
    return "".join(parts), spans


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """The turns that :func:`write_turns` was given."""
    role = lambda x: re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(x))
    return [(role(a), unescape(b)) for a, b in _TURN.findall(formatted)]


def reply_paths(messages: DataFrame) -> DataFrame:
    """Each leaf's way to its root: ``tree``, ``leaf``, ``node`` and ``distance`` from the leaf.

    ``messages`` has ``tree`` (not null), ``node`` (unique in its tree) and ``parent``; a message
    whose parent is null or missing is a root.  Replies that follow each other in a circle
    raise ValueError.
    """
    own = messages.select("tree", "node", "parent")
    parents = own.select("tree", F.col("node").alias("parent"))
    jumps = stored(own.join(parents, ["tree", "parent"]).select("tree", "node", F.col("parent").alias("up")), "replies")
    leaves = own.select("tree", "node").join(jumps.select("tree", F.col("up").alias("node")), ["tree", "node"], "left_anti")
    paths = leaves.select("tree", F.col("node").alias("leaf"), "node", F.lit(0).cast("long").alias("distance"))
    most, step = own.count(), 1
    while jumps.take(1):
        if step > most:
            raise ValueError("some messages reply to each other in a circle")
        further = paths.join(jumps, ["tree", "node"]).select("tree", "leaf", F.col("up").alias("node"), (F.col("distance") + step).alias("distance"))
        paths = stored(paths.unionByName(further), "reply-paths")
        following = jumps.select("tree", F.col("node").alias("up"), F.col("up").alias("next"))
        jumps = stored(jumps.join(following, ["tree", "up"]).select("tree", "node", F.col("next").alias("up")), "replies")
        step *= 2
    return paths


def format_trees(messages: DataFrame, branches: int = 1) -> DataFrame:
    """The ``branches`` best conversations of each tree, one row for each.

    ``messages`` has ``tree``, ``node``, ``parent``, ``role``, ``text`` and ``score``.
    Branches are ranked by the mean of their scores (a null counts as 0), ties by the
    smaller leaf.  Null roles and texts count as empty; messages with a null ``tree`` are one
    tree.  Returns ``tree``, ``leaf``,
    ``rank``, ``formatted`` and ``loss_spans`` (begin and end of each text to learn from).
    """
    kinds = messages.schema
    messages = messages.withColumn("tree", F.struct("tree"))  # joins match null inside a struct
    said = messages.select(
        "tree", "node", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"), F.coalesce("score", F.lit(0.0)).alias("score")
    )
    paths = reply_paths(messages)
    scored = paths.join(said.select("tree", "node", "score"), ["tree", "node"]).groupBy("tree", "leaf").agg(F.avg("score").alias("score"))
    best = Window.partitionBy("tree").orderBy(F.desc("score"), "leaf")
    chosen = scored.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= branches).select("tree", "leaf", "rank")
    turns = (
        paths.join(chosen, ["tree", "leaf"])
        .join(said, ["tree", "node"])
        .groupBy("tree", "leaf", "rank")
        .agg(F.array_sort(F.collect_list(F.struct((-F.col("distance")).alias("place"), "role", "text"))).alias("turns"))
        .select("tree.tree", "leaf", "rank", "turns")
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            made = [write_turns((t["role"], t["text"]) for t in turns) for turns in batch.column("turns").to_pylist()]
            spans = [[{"begin": a, "end": b} for a, b in x] for _, x in made]
            kind = pa.list_(pa.struct([("begin", pa.int64()), ("end", pa.int64())]))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:3], pa.array([x for x, _ in made], pa.string()), pa.array(spans, kind)], ["tree", "leaf", "rank", "formatted", "loss_spans"]
            )

    return turns.mapInArrow(
        run, f"tree {kinds['tree'].dataType.simpleString()}, leaf {kinds['node'].dataType.simpleString()}, rank int, "
        "formatted string, loss_spans array<struct<begin: long, end: long>>"
    )


def turn_messages(conversations: DataFrame) -> DataFrame:
    """Conversations stored turn by turn as trees without branches.

    Turns of equal number, or without one, follow each other by role and text.
    """
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    return conversations.select(
        F.col("conv_id").alias("tree"), F.row_number().over(order).cast("long").alias("node"), "role", "text"
    ).select("tree", "node", (F.col("node") - 1).alias("parent"), "role", "text", F.lit(0.0).alias("score"))


def read_back(formatted: DataFrame) -> DataFrame:
    """Digests of what formatted conversations hold, to compare with what they were made from.

    ``turns_sha256`` covers the role, a line break, the text and a line break of each turn;
    ``loss_chars`` and ``loss_sha256`` what lies under the loss spans, unescaped.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, spans in zip(batch.column("formatted").to_pylist(), batch.column("loss_spans").to_pylist()):
                turns = read_turns(text)
                learnt = "".join(unescape(text[x["begin"] : x["end"]]) for x in spans)
                digest = lambda x: hashlib.sha256(x.encode()).hexdigest()
                rows.append((len(turns), digest("".join(f"{a}\n{b}\n" for a, b in turns)), len(learnt), digest(learnt), len(text)))
            names = ["n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
            columns = [pa.array(x) for x in zip(*rows)] if rows else [pa.array([], t) for t in (pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64())]
            yield pa.RecordBatch.from_arrays([batch.column("tree"), *columns], ["tree", *names])

    return formatted.select("tree", "formatted", "loss_spans").mapInArrow(
        run, f"tree {formatted.schema['tree'].dataType.simpleString()}, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    )
