"""Repaired conversations against a search that keeps whole edit strings."""

from __future__ import annotations

import hashlib
import random
import re

from riverscore.llm.turn_repair import EDITS, Repair, repair_summaries, repair_turns

NEXT = ({"s": 1, "u": 2}, {"u": 2}, {"a": 3}, {"u": 2})
SCHEMA = "conv_id long, turn long, role string, text string, key int, edit string"


def plainly(turns):
    """The summary of one conversation's (turn, role, text) in order."""

    def with_inserts(ways):
        for _ in range(3):
            for state, (cost, edits, turns_) in list(ways.items()):
                for role, target in NEXT[state].items():
                    made = cost + 3, edits + "I", turns_ + [({"u": "user", "a": "assistant"}.get(role), "")]
                    if role != "s" and (target not in ways or made[:2] < ways[target][:2]):
                        ways[target] = made
        return ways

    ways, seen, faults = with_inserts({0: (0, "", [])}), set(), []
    for _, role, text in turns:
        shown = re.findall(r"[^\x20\x09-\x0D]", text)
        faults.append("blank" if not shown else "duplicate" if (role, text) in seen else "" if shown[-1] in ".!?" else "truncated")
        seen.add((role, text))
        offers = []
        for state, (cost, edits, kept) in ways.items():
            offers.append((state, (cost + 4, edits + "D", kept)))
            if faults[-1] not in ("blank", "duplicate"):
                dearer = cost + 3 * (faults[-1] == "truncated")
                for to, target in NEXT[state].items():
                    if to == role[:1]:
                        offers.append((target, (dearer, edits + "K", kept + [(role, text)])))
                    elif to != "s":
                        offers.append((target, (dearer + 3, edits + "R", kept + [({"u": "user", "a": "assistant"}[to], text)])))
        ways = with_inserts({state: min((way for s, way in offers if s == state), key=lambda w: w[:2]) for state, _ in offers})
    cost, edits, kept = min((ways[s] for s in (0, 3) if s in ways), key=lambda w: w[:2])
    numbers = {t for t, _, _ in turns if t is not None}
    return (
        max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0,
        *(faults.count(f) for f in ("blank", "duplicate", "truncated")),
        sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:])),
        cost,
        edits,
        hashlib.sha256("\n".join(f"{role}:{text}" for role, text in kept).encode()).hexdigest(),
    )


def test_summaries_equal_the_plain_search(spark):
    # Invented turns with every fault, null and repeated places, and roles that don't exist.
    draw = random.Random(5)
    texts = ["Yes.", "No!", "Why?", "and then", " ", "", "Fine. \n", "Go on.", "It is.", "Well?", None]
    roles = ["user", "assistant", "system", "tool", "", None]
    conversations = {
        number: [
            (draw.choice([None, *range(length + 3)]), draw.choices(roles, (6, 6, 2, 1, 1, 1))[0], draw.choice(texts))
            for _ in range(length)
        ]
        for number, length in enumerate([*range(1, 15)] * 12 + [400])
    }
    rows = [(number, *turn, 1, "x") for number, turns in conversations.items() for turn in turns]
    draw.shuffle(rows)
    found = {r[0]: tuple(r)[1:] for r in repair_summaries(repair_turns(spark.createDataFrame(rows, SCHEMA))).collect()}
    assert len(found) == len(conversations)
    for number, turns in conversations.items():
        known = [(t, " " if r is None else r, " " if x is None else x) for t, r, x in turns]
        known.sort(key=lambda turn: (turn[0] is not None, turn[0] or 0, *turn[1:]))
        assert found[number] == plainly(known), known


def test_edits_show_what_happened_to_each_turn(spark):
    # An invented conversation.
    turns = [(0, "user", "Hello."), (1, "user", "Anyone?"), (3, "assistant", "Yes."), (3, "assistant", "Yes."), (4, "user", "Good.")]
    edits = repair_turns(spark.createDataFrame([(None, *t, None, None) for t in turns], SCHEMA))
    assert edits.columns == ["conv_id", *EDITS]
    found = [(r["position"], r["edit"], r["role"], r["text"], r["fault"], r["missing"]) for r in edits.orderBy("position").collect()]
    assert found == [
        (0, "K", "user", "Hello.", None, 0),
        (1, "I", "assistant", "", None, 0),
        (2, "K", "user", "Anyone?", None, 0),
        (3, "K", "assistant", "Yes.", None, 1),
        (4, "D", "assistant", "Yes.", "duplicate", 0),
        (5, "K", "user", "Good.", None, 0),
        (6, "I", "assistant", "", None, 0),
    ]


def test_edits_leave_memory_once_all_ways_share_them():
    search, waiting, most = Repair(), 0, 0
    for number in range(20_000):
        waiting += 1 - len(search.add("ua"[number % 2], False, number % 7 == 0).replace("I", ""))
        most = max(most, waiting)
    assert most < 20


def test_an_empty_table(spark):
    assert repair_summaries(repair_turns(spark.createDataFrame([], SCHEMA))).collect() == []
