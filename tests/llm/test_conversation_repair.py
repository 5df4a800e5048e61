"""Conversation repair against a search through all edits.  All turns here are made up for the test."""

from __future__ import annotations

import functools
import hashlib
import random
import re

import pytest

from eavcast.llm import conversation_repair

SCHEMA = "conv_id long, turn long, role string, text string, place string"


def best_edits(turns, faults):
    """The cheapest (cost, letters) of all edits with at most three insertions in a row."""

    @functools.cache
    def rest(k, last, inserted):
        follows = {"": "su", "s": "u", "u": "a", "a": "u"}[last]
        fitting = follows[-1]
        steps = [(3, "I", k, fitting, inserted + 1)] if inserted < 3 else []
        if k < len(turns):
            steps.append((4, "D", k + 1, last, 0))
            if faults[k] not in ("blank", "duplicate"):
                more = 3 * (faults[k] == "truncated")
                steps.append((3 + more, "R", k + 1, fitting, 0))
                if turns[k][1][:1] and turns[k][1][0] in follows:
                    steps.append((more, "K", k + 1, turns[k][1][0], 0))
        found = [(cost + rest(*to)[0], letter + rest(*to)[1]) for cost, letter, *to in steps]
        return min(found + [(0, "")] * (k == len(turns) and last in ("", "a")), default=(10**9, ""))

    return rest(0, "", 0)


def expected(rows):
    """Counts, cheapest repair and repaired lines of one conversation, worked out turn by turn."""
    rows = sorted(((t, " " if r is None else r, " " if x is None else x) for t, r, x in rows), key=lambda r: (r[0] is not None, r))
    faults, seen = [], set()
    for _, role, text in rows:
        visible = re.findall("[^\x20\x09-\x0D]", text)
        faults.append("blank" if not visible else "duplicate" if (role, text) in seen else "truncated" if visible[-1] not in ".!?" else "")
        seen.add((role, text))
    numbers = {t for t, _, _ in rows if t is not None}
    cost, letters = best_edits(rows, faults)
    lines, left, last = [], iter(rows), ""
    for letter in letters:
        _, role, text = next(left) if letter != "I" else (None, None, "")
        if letter in "RI":
            role = "assistant" if last == "user" else "user"
        if letter != "D":
            lines.append(f"{role}:{text}")
            last = "user" if role[0] == "u" else role
    illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:]))
    return (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0, faults.count("blank"), faults.count("duplicate"),
            faults.count("truncated"), illegal, cost, letters, "\n".join(lines))


def repaired(spark, rows):
    conversations, turns = conversation_repair.repair(spark.createDataFrame(rows, SCHEMA).repartition(3))
    lines = {}
    for r in sorted(turns.collect(), key=lambda r: r.place):
        lines.setdefault(r.conv_id, []).append(f"{r.role}:{r.text}")
    digests = {r.conv_id: r.sha256 for r in conversation_repair.content_digests(turns).collect()}
    assert digests == {c: hashlib.sha256("\n".join(own).encode()).hexdigest() for c, own in lines.items()}
    return {r[0]: (*r[1:], "\n".join(lines.get(r[0], []))) for r in conversations.collect()}


@pytest.mark.parametrize("block", [3, 1024])
def test_repairs_are_the_cheapest(spark, monkeypatch, block):
    monkeypatch.setattr(conversation_repair, "BLOCK", block)
    draw = random.Random(block)
    roles = ["user", "assistant", "user", "assistant", "system", "tool", "", None]
    texts = ["Yes.", "No!", "Why?", "and then", "ok. \n", "\t", "", None, "Yes. "]
    rows = [(c, draw.choice([None, *range(9)]), draw.choice(roles), draw.choice(texts), "other")
            for c in [None, *range(40)] for _ in range(draw.randrange(1, 10))]
    own = {}
    for r in rows:
        own.setdefault(r[0], []).append(r[1:4])
    assert repaired(spark, rows) == {c: expected(turns) for c, turns in own.items()}


def test_conversation_over_many_blocks(spark, monkeypatch):
    monkeypatch.setattr(conversation_repair, "BLOCK", 16)
    long = "so " * 300_000
    rows = [(7, k, "user" if k % 2 == 0 else "assistant", f"{long if k == 5 else ''}{k}.", "x") for k in range(600) if k != 401]
    got = repaired(spark, rows)[7]
    assert got[:7] == (1, 0, 0, 0, 1, 3, "K" * 401 + "I" + "K" * 198)
    assert got[7].count("\n") == 599


def test_no_turns(spark):
    conversations, turns = conversation_repair.repair(spark.createDataFrame([], SCHEMA))
    assert conversations.count() == turns.count() == conversation_repair.content_digests(turns).count() == 0
