"""Repair of conversations against a plain search over all edits.

All chat turns below are made up for these tests.
"""

from __future__ import annotations

import hashlib
import random
from functools import lru_cache

import numpy as np
import pandas as pd
import pytest

from cartlens.llm import conversation_repair, edit_paths

SCHEMA = "conv_id long, turn long, role string, text string, place string, digest string"


def _least(turns: str) -> tuple[int, str, str]:
    """Cost, letters and edits of the cheapest repair, the least letters first."""

    @lru_cache(None)
    def best(at: int, last: str, inserted: int) -> tuple[int, str, str]:
        due = "a" if last == "u" else "u"
        found = [(0, "", "")] if at == len(turns) and last in ("", "a") else []
        ways = [(5, "I", due, at, due)] if inserted < 2 else []
        if at < len(turns):
            role = "suax"[(edit_paths.KEPT + edit_paths.TRUNCATED + edit_paths.DELETED).index(turns[at]) % 4]
            more = 5 if turns[at] in edit_paths.TRUNCATED else 0
            ways.append((2, "D", "D", at + 1, last))
            if turns[at] not in edit_paths.DELETED:
                ways.append((1 + more, "R", due.upper(), at + 1, due))
                if role == due or (role == "s" and last == ""):
                    ways.append((more, "K", "K", at + 1, role))
        for price, letter, edit, place, state in ways:
            cost, letters, edits = best(place, state, inserted + 1 if letter == "I" else 0)
            found.append((cost + price, letter + letters, edit + edits))
        return min(found, default=(1 << 40, "", ""))

    return best(0, "", 0)


def _lists(count: int, longest: int) -> list[str]:
    pick = random.Random(5)
    return ["", *("".join(pick.choices("suaxSUAX0123", [1, 4, 4, 1, 1, 2, 2, 1, 1, 1, 1, 1], k=pick.randint(1, longest))) for _ in range(count))]


def test_cheapest_edits_equal_a_full_search():
    lists = _lists(1500, 12)
    found = edit_paths.cheapest_edits(pd.Series(lists), np.array(edit_paths.ENDING), np.zeros(len(lists), int))
    for turns, row in zip(lists, found.itertuples(), strict=True):
        cost, _, edits = _least(turns)
        assert (row.cost, row.edits + edit_paths.ENDING_EDITS[row.leaves]) == (cost, edits)


def _conversations() -> list[tuple]:
    pick = random.Random(8)
    texts = ["Hello there.", "And then?", "no end", "  ", "", None, "Stop! ", "Fine. ", "x\x0b."]
    rows = []
    for conversation in [None, *range(30)]:
        for turn in range(pick.randint(1, 9)):
            number = pick.choice([turn, turn, turn, turn + 3, None, 2])
            role = pick.choice(["user", "assistant", "user", "assistant", "system", None, "", "tool"])
            rows += [(conversation, number, role, pick.choice(texts), "own", "own")] * pick.choice([1, 1, 2])
    return rows


def _expected(rows: list[tuple]) -> tuple:
    """What the repair of one conversation finds."""
    turns = [(turn, role or "", text or "") for _, turn, role, text, *_ in rows]
    turns.sort(key=lambda t: (t[0] is not None, t[0] or 0, hashlib.md5(f"{t[1]}\0{t[2]}".encode()).digest()))
    marks, faults, seen = "", {"blank": 0, "duplicate": 0, "truncated": 0}, set()
    for _, role, text in turns:
        solid = text.strip(" \t\n\x0b\f\r")
        fault = "blank" if not solid else "duplicate" if (role, text) in seen else "truncated" if solid[-1] not in ".!?" else None
        seen.add((role, text))
        if fault:
            faults[fault] += 1
        names = edit_paths.KEPT if not fault else edit_paths.TRUNCATED if fault == "truncated" else edit_paths.DELETED
        marks += names["sua".find(role[0]) if role and role[0] in "sua" else 3]
    numbers = {turn for turn, _, _ in turns if turn is not None}
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:], strict=False))
    cost, audit, edits = _least(marks)
    lines, left = [], iter(turns)
    for edit in edits:
        _, role, text = (None, None, "") if edit in "ua" else next(left)
        if edit != "D":
            lines.append(f"{ {'u': 'user', 'a': 'assistant'}.get(edit.lower(), role) }:{text}")
    return gaps, *faults.values(), illegal, cost, audit, hashlib.sha256("\n".join(lines).encode()).hexdigest()


@pytest.mark.parametrize("block_turns", [3, conversation_repair.BLOCK_TURNS])
def test_report_equals_a_full_search(spark, monkeypatch, block_turns):
    monkeypatch.setattr(conversation_repair.plan_repairs, "__defaults__", (block_turns,))
    rows = _conversations()
    turns = spark.createDataFrame(rows, SCHEMA).repartition(4)
    others = spark.createDataFrame([(99,)], "conv_id long").unionByName(turns.select("conv_id"))
    found = {row[0]: tuple(row[1:]) for row in conversation_repair.repair_report(turns, others).collect()}
    empty = (0, 0, 0, 0, 0, 0, "", hashlib.sha256(b"").hexdigest())
    assert found.pop(99) == empty
    assert found == {c: _expected([r for r in rows if r[0] == c]) for c in {r[0] for r in rows}}


def test_no_turns(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert conversation_repair.repair_report(none, none).count() == 0
