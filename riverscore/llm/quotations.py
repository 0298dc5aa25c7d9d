"""Rebuild conversations from messages that quote each other.

Quoted lines, however deep, are told from a message's own by their marks.
Every passage (all lines of one level) is hashed in a normal form, by itself and
together with what it quotes in turn, and so is every line. What is quoted is taken
to come from the last earlier message that has it as its own. A passage with all or
the first of its nested quotations says more than the passage alone, and that more
than single lines; of these, the message that most text leads to counts. Replies that hang together are a
conversation. A line that very many messages share costs no more than others:
lines are sorted over all tasks, never gathered by their content.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import chain

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window, functions as F

from riverscore.llm.batches import text_slices
from riverscore.operators.ordered import running_total
from riverscore.sources.workspace import shared_dir

_QUOTED = re.compile(r"[ \t]*((?:>[ \t]?)+)(.*)", re.DOTALL)
#: The line that mail programs put before a quotation.
_INTRODUCTION = re.compile(r"(?:on|am|le|el)\b.{0,200}\b(?:wrote|schrieb|écrit|escribió).{0,80}:", re.IGNORECASE)


def split_quotes(text: str | None) -> tuple[str, list[tuple[int, str]]]:
    """A message's own text, and all its lines with their quote level (0 for its own)."""
    lines, own = [], []
    source = (text or "").split("\n")
    for at, line in enumerate(source):
        if match := _QUOTED.fullmatch(line):
            lines.append((match[1].count(">"), match[2]))
        elif not (
            _INTRODUCTION.fullmatch(line.strip())
            and any(_QUOTED.fullmatch(x) for x in source[at + 1 : at + 3])
        ):
            lines.append((0, line))
            own.append(line.rstrip())
    return "\n".join(own).strip("\n"), lines


def _hash(line: str) -> int:
    return xxhash.xxh3_64_intdigest(" ".join(line.lower().split())) - (1 << 63)


def _passages(lines: list[tuple[int, str]]) -> Iterator[tuple[int, int, str]]:
    """Level, rank and text to hash of each passage: alone (1), with the next one below it (2), with all below (3)."""
    levels: dict[int, list[str]] = {}
    for level, line in lines:
        if line.strip():
            levels.setdefault(level, []).append(line)
    below = everything = ""
    for level in sorted(levels, reverse=True):
        passage = str(_hash(" ".join(levels[level])))
        everything = str(_hash(f"{passage} {everything}"))
        yield level, 1, f"passage {passage}"
        yield level, 2, f"pair {passage} {below}"
        yield level, 3, f"all {everything}"
        below = passage


def _parts(messages: DataFrame) -> DataFrame:
    """Each message with its own text, and its lines and passages: level, rank (0 for lines), hash and length."""
    kind = "array<struct<level: int, rank: int, hash: bigint, size: int>>"
    arrow = pa.list_(pa.struct([("level", pa.int32()), ("rank", pa.int32()), ("hash", pa.int64()), ("size", pa.int32())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            split = [split_quotes(text) for text in part.column("text").to_pylist()]
            lines = [
                [
                    {"level": level, "rank": rank, "hash": _hash(line), "size": len(line)}
                    for level, rank, line in chain(((level, 0, line) for level, line in found), _passages(found))
                    if line.strip()
                ]
                for _, found in split
            ]
            yield pa.RecordBatch.from_arrays(
                [part.column("id"), part.column("sent"), part.column("speaker"), pa.array([own for own, _ in split], pa.string()), pa.array(lines, arrow)],
                names=["id", "sent", "speaker", "text", "lines"],
            )

    kinds = dict(messages.dtypes)
    return messages.mapInArrow(run, f"id long, sent {kinds['sent']}, speaker string, text string, lines {kind}")


def _replied_to(parts: DataFrame) -> DataFrame:
    """For each message with a known quotation, ``id`` and ``parent_id``."""
    lines = parts.select("id", "sent", F.explode("lines").alias("line")).select("id", "sent", "line.*")
    lines = lines.withColumn("own", F.when(F.col("level") == 0, F.struct("sent", "id")))
    # Quoted lines come before the own lines of the same message, so none finds itself.
    order = [F.col("sent"), F.col("id"), F.col("own").isNotNull()]
    placed = lines.orderBy("hash", *order).withColumn("task", F.spark_partition_id()).checkpoint()
    near = Window.partitionBy("task", "hash").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    earlier = Window.partitionBy("hash").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    carried = placed.groupBy("hash", "task").agg(F.max("own").alias("own")).select("hash", "task", F.max("own").over(earlier).alias("before"))
    found = (
        placed.withColumn("source", F.last("own", ignorenulls=True).over(near))
        .where("own IS NULL")
        .join(carried, ["hash", "task"])
        .select("id", "level", "rank", "size", F.coalesce("source", "before").getField("id").alias("parent_id"))
        .where("parent_id IS NOT NULL")
    )
    votes = found.groupBy("id", "level", "rank", "parent_id").agg(F.sum("size").alias("size"))
    return votes.groupBy("id").agg(F.max_by("parent_id", F.struct(-F.col("level"), "rank", "size", "parent_id")).alias("parent_id"))


def _first_messages(parents: DataFrame) -> DataFrame:
    """For each message with a parent, the first message of its conversation.

    Every round doubles the number of replies that a row has followed back. Rows
    that have arrived stay out of later rounds, so these only hold long conversations.
    """
    arrived, under_way = parents.limit(0), parents
    while True:
        known = under_way.withColumn("first", F.lit(False)).union(arrived.withColumn("first", F.lit(True)))
        above = known.select(F.col("id").alias("parent_id"), F.col("parent_id").alias("next"), "first")
        moved = under_way.join(above, "parent_id", "left").select(
            "id", F.coalesce("next", "parent_id").alias("parent_id"), F.coalesce("first", F.lit(True)).alias("first")
        )
        moved = moved.checkpoint()
        arrived = arrived.union(moved.where("first").drop("first"))
        under_way = moved.where("NOT first").drop("first")
        if under_way.isEmpty():
            return arrived


def conversations(
    messages: DataFrame, key: str = "message_id", sent: str = "sent", speaker: str = "role", text: str = "text"
) -> DataFrame:
    """Order messages into conversations, without their quotations.

    One row per message: ``key``, ``conversation_id`` (the key of its first message),
    ``position`` from 1, so that replies follow what they answer, ``parent_id``
    (null if the message answers none that is known), ``speaker`` and ``text``.
    Keys are whole numbers; rows with the same key count as one message, and rows
    without one are left out. Null texts are empty. A message without quotations
    that no other quotes is a conversation of its own.
    """
    shared_dir(messages.sparkSession)
    rows = messages.select(
        F.col(key).cast("long").alias("id"), F.col(sent).alias("sent"), F.col(speaker).cast("string").alias("speaker"), F.col(text).cast("string").alias("text")
    ).where("id IS NOT NULL")
    single = rows.groupBy("id").agg(F.min(F.struct("sent", "speaker", "text")).alias("x")).select("id", "x.*")
    parts = _parts(single).checkpoint()
    parents = _replied_to(parts).checkpoint()
    groups = _first_messages(parents).toDF("id", "conversation_id")
    joined = parts.drop("lines").join(parents, "id", "left").join(groups, "id", "left")
    joined = joined.withColumn("conversation_id", F.coalesce("conversation_id", "id"))
    return running_total(joined, ["conversation_id"], ["sent", "id"]).select(
        F.col("id").alias(key), "conversation_id", (F.col("_before") + 1).alias("position"), "parent_id", F.col("speaker").alias(speaker), F.col("text").alias(text)
    )
