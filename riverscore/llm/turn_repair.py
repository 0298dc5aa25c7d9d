"""Repair the turns of conversations with the fewest, cheapest edits.

A conversation should be an optional system turn followed by pairs of a user's and
an assistant's turn. Which edits are cheapest is found by a Viterbi search over the
turns in order: for each state that the repaired conversation can be in, only the
best way there survives. The ways form a tree. As soon as all of them share their
beginning, its edits are final and given out with their turns, so memory holds only
the stretch that is still open, however long a conversation is.
"""

from __future__ import annotations

import hashlib
from collections import deque
from collections.abc import Callable, Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from riverscore.llm.batches import SLICE_BYTES, text_slices

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
COST = {KEEP: 0, REROLE: 3, DELETE: 4, INSERT: 3}
#: A truncated turn that stays costs this much more.
TRUNCATED = 3

#: States of the repaired conversation by its last turn, and what may follow. Ends are nothing and the assistant's.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
FOLLOWS = ({"s": SYSTEM, "u": USER}, {"u": USER}, {"a": ASSISTANT}, {"u": USER})
ENDS = (NOTHING, ASSISTANT)
#: Most that it can cost to go on from the second state as one could from the first. A way dearer by more is lost.
DETOUR = {(NOTHING, ASSISTANT): 4, (NOTHING, USER): 7, (SYSTEM, ASSISTANT): 0, (SYSTEM, USER): 3}

WHITE = " \t\n\v\f\r"


class Edit:
    """A node in the tree of edits, with its branches and a jump far back for quick comparisons."""

    __slots__ = ("before", "jump", "depth", "kind", "branches", "survives")

    def __init__(self, before: Edit | None, kind: str):
        self.before, self.kind, self.branches, self.survives = before, kind, set(), 0
        self.depth = before.depth + 1 if before else 0
        if before is None:
            self.jump = self
        elif before.depth - before.jump.depth == before.jump.depth - before.jump.jump.depth:
            self.jump = before.jump.jump
        else:
            self.jump = before

    def precedes(self, other: Edit) -> bool:
        """Whether the edits up to here come first in the alphabet. Neither may be the beginning of the other."""
        one, two = self, other
        while one.depth > two.depth:
            one = one.jump if one.jump.depth >= two.depth else one.before
        while two.depth > one.depth:
            two = two.jump if two.jump.depth >= one.depth else two.before
        while one.before is not two.before:
            one, two = (one.before, two.before) if one.jump is two.jump else (one.jump, two.jump)
        return one.kind < two.kind


class Repair:
    """The search over one conversation. :meth:`add` and :meth:`end` give out the edits that are final."""

    def __init__(self) -> None:
        self.root = Edit(None, "")
        self.ways: dict[int, tuple[int, Edit]] = {}
        self._survive(self._with_inserts({NOTHING: (0, self.root)}))

    @staticmethod
    def _offer(ways: dict[int, tuple[int, Edit]], state: int, cost: int, before: Edit, kind: str) -> None:
        known = ways.get(state)
        if known is None or cost <= known[0]:
            edit = Edit(before, kind)
            if known is None or cost < known[0] or edit.precedes(known[1]):
                ways[state] = cost, edit

    def _with_inserts(self, ways: dict[int, tuple[int, Edit]]) -> dict[int, tuple[int, Edit]]:
        # Two turns in a row can be missing at most; a third would lead back.
        for _ in range(2):
            for state, (cost, edit) in list(ways.items()):
                for role, target in FOLLOWS[state].items():
                    if role != "s":
                        self._offer(ways, target, cost + COST[INSERT], edit, INSERT)
        return {
            state: (cost, edit)
            for state, (cost, edit) in ways.items()
            if not any((state, to) in DETOUR and to in ways and cost > ways[to][0] + DETOUR[state, to] for to in (USER, ASSISTANT))
        }

    def _survive(self, ways: dict[int, tuple[int, Edit]]) -> None:
        """Join the new ways to the tree, and cut what leads to none of them."""
        for _, edit in ways.values():
            edit.survives += 1
            while edit.before is not None and edit not in edit.before.branches:
                edit.before.branches.add(edit)
                edit = edit.before
        for _, edit in self.ways.values():
            edit.survives -= 1
            while not edit.survives and not edit.branches and edit.before is not None:
                edit.before.branches.discard(edit)
                edit = edit.before
        self.ways = ways

    def _final(self) -> str:
        """The edits that all ways share, which leave the tree."""
        found = []
        while not self.root.survives and len(self.root.branches) == 1:
            (self.root,) = self.root.branches
            self.root.before.branches.clear()
            self.root.before = None
            found.append(self.root.kind)
        return "".join(found)

    def add(self, initial: str, unusable: bool, truncated: bool) -> str:
        ways: dict[int, tuple[int, Edit]] = {}
        for state, (cost, edit) in self.ways.items():
            self._offer(ways, state, cost + COST[DELETE], edit, DELETE)
            if not unusable:
                dearer = cost + TRUNCATED * truncated
                for role, target in FOLLOWS[state].items():
                    if role == initial:
                        self._offer(ways, target, dearer, edit, KEEP)
                    elif role != "s":
                        self._offer(ways, target, dearer + COST[REROLE], edit, REROLE)
        self._survive(self._with_inserts(ways))
        return self._final()

    def end(self) -> str:
        best = None
        for state in ENDS:
            if state in self.ways:
                cost, edit = self.ways[state]
                if best is None or cost < best[0] or (cost == best[0] and edit.precedes(best[1])):
                    best = cost, edit
        self._survive({ASSISTANT: best})
        return self._final()


EDITS = {
    "position": "long",
    "turn": "long",
    "edit": "string",
    "role": "string",
    "text": "string",
    "fault": "string",
    "illegal": "boolean",
    "missing": "long",
    "cost": "long",
}
SUMMARY = {
    "gaps": "long",
    "blank": "long",
    "duplicate": "long",
    "truncated": "long",
    "illegal": "long",
    "cost": "long",
    "audit": "string",
    "repaired_sha256": "string",
}


def _repaired(turns: Iterable[tuple]) -> Iterator[tuple]:
    """The edits of one conversation's turns (key, turn, role, text, later), as rows of ``EDITS``."""
    search, waiting = Repair(), deque()
    position, last = 0, "a"
    before, initial, number = None, None, None

    def given(edits: str) -> Iterator[tuple]:
        nonlocal position, last
        for edit in edits:
            turn, role, text, fault, illegal, missing = (None, "", "", None, False, 0) if edit == INSERT else waiting.popleft()
            if edit in (REROLE, INSERT):
                role = "assistant" if last == "u" else "user"
            if edit != DELETE:
                last = role[:1]
            cost = COST[edit] + (TRUNCATED if fault == "truncated" and edit != DELETE else 0)
            yield position, turn, edit, role, text, fault, illegal, missing, cost
            position += 1

    for _, turn, role, text, later in turns:
        end = text.rstrip(WHITE)[-1:]
        copy = later or before == (turn, role, text)
        fault = "blank" if not end else "duplicate" if copy else None if end in ".!?" else "truncated"
        illegal = initial is not None and initial + role[:1] not in ("su", "ua", "au")
        missing = turn - number - 1 if None not in (turn, number) and turn > number else 0
        before, initial, number = (turn, role, text), role[:1], number if turn is None else turn
        waiting.append((turn, role, text, fault, illegal, missing))
        yield from given(search.add(role[:1], fault in ("blank", "duplicate"), fault == "truncated"))
    yield from given(search.end())


def _summed(edits: Iterable[tuple]) -> tuple:
    """The row of ``SUMMARY`` for the edits (key, turn, ...) of one conversation."""
    faults = dict.fromkeys(("blank", "duplicate", "truncated"), 0)
    gaps = illegal = cost = 0
    audit, digest, between = [], hashlib.sha256(), ""
    for _, _, _, edit, role, text, fault, unlike, missing, price in edits:
        gaps, illegal, cost = gaps + missing, illegal + unlike, cost + price
        audit.append(edit)
        if fault:
            faults[fault] += 1
        if edit != DELETE:
            digest.update(f"{between}{role}:{text}".encode())
            between = "\n"
    return gaps, *faults.values(), illegal, cost, "".join(audit), digest.hexdigest()


def _by_conversation(rows: DataFrame, made: dict[str, str], function: Callable[[Iterable[tuple]], Iterable[tuple]]) -> DataFrame:
    """Apply ``function`` to the rows of each conversation as they come, with its key in the first column.

    The rows of a conversation stand next to each other in a partition.
    """
    key = rows.columns[0]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind: list[pa.DataType] = []

        def single() -> Iterator[tuple]:
            for batch in batches:
                for part in text_slices([batch], "text"):
                    kind[:] = [part.schema.field(0).type]
                    yield from zip(*(column.to_pylist() for column in part.columns))

        def batch(found: list[tuple]) -> pa.RecordBatch:
            first, *others = zip(*found)
            return pa.RecordBatch.from_arrays([pa.array(first, kind[0]), *map(_array, others, made.values())], names=[key, *made])

        found, size = [], 0
        for one, turns in groupby(single(), itemgetter(0)):
            for row in function(turns):
                found.append((one, *row))
                size += 100 + sum(len(x) for x in row if isinstance(x, str))
                if size > SLICE_BYTES:
                    yield batch(found)
                    found, size = [], 0
        if found:
            yield batch(found)

    schema = ", ".join(f"{name} {kind}" for name, kind in made.items())
    return rows.mapInArrow(run, f"`{key}` {dict(rows.dtypes)[key]}, {schema}")


def _array(values: tuple, kind: str) -> pa.Array:
    return pa.array(values, {"long": pa.int64(), "boolean": pa.bool_(), "string": pa.string()}[kind])


def repair_turns(
    turns: DataFrame, key: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text"
) -> DataFrame:
    """Edit each conversation into an optional system turn and pairs of user and assistant.

    A turn is kept (``K``, free), given the other side's role (``R``, 3) or deleted
    (``D``, 4), and an empty turn can be inserted anywhere (``I``, 3). Blank turns and
    those whose role and text came earlier must go; one that doesn't end in ``.``,
    ``!`` or ``?`` costs 3 more if it stays. Of equally cheap ways the first in the
    alphabet counts.

    One row per edit: the key, ``position`` (order of the edits, from 0), ``turn``, ``edit``,
    ``role`` and ``text`` after it, ``fault`` of the turn (``blank``, ``duplicate`` or
    ``truncated``), ``illegal`` (whether its role couldn't follow the one before),
    ``missing`` (turn numbers left out before it) and ``cost``. Rows without ``D`` are the
    repaired conversation. The edits of a conversation stand next to each other in order.

    Turns are whole numbers; null ones come first, and equal ones in the order of role and
    text. A null role or text is taken as one space. Rows with a null key are one conversation.
    """
    rows = turns.select(
        F.col(f"`{key}`").alias("key"),
        F.col(f"`{turn}`").cast("long").alias("turn"),
        *[F.coalesce(F.col(f"`{c}`").cast("string"), F.lit(" ")).alias(n) for c, n in ((role, "role"), (text, "text"))],
    )
    # Two hashes stand for role and text. Only what occurs repeatedly is joined back.
    place = F.struct(F.col("turn").isNotNull(), F.col("turn"))
    hashed = rows.withColumns({"one": F.xxhash64("role", "text"), "two": F.xxhash64("text", "role"), "place": place})
    copies = hashed.groupBy("key", "one", "two").agg(F.min("place").alias("first"), F.count("*").alias("count")).where("count > 1")
    match = F.expr("h.key <=> c.key AND h.one = c.one AND h.two = c.two")
    marked = hashed.alias("h").join(copies.alias("c"), match, "left").select(
        F.col("h.key").alias(key), "turn", "role", "text", F.coalesce(F.col("place") > F.col("first"), F.lit(False)).alias("later")
    )
    ordered = marked.repartition(key).sortWithinPartitions(key, "turn", "role", "text")
    return _by_conversation(ordered, EDITS, _repaired)


def repair_summaries(edits: DataFrame) -> DataFrame:
    """One row per conversation of :func:`repair_turns`, whose order it needs.

    Gives the key, ``gaps`` (turn numbers left out), the number of ``blank``, ``duplicate``
    and ``truncated`` turns by their first fault, ``illegal`` successions, ``cost``, ``audit``
    (the edits in order) and ``repaired_sha256`` of the repaired turns, written as ``role:text``
    lines.
    """
    return _by_conversation(edits, SUMMARY, lambda rows: [_summed(rows)])
