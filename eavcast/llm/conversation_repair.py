"""Repair of conversations whose turns are blank, repeated, cut off or out of order.

A sound conversation is an optional system turn, then user and assistant turns
in turn, or nothing.  Turns may be kept, given another role, deleted, or new
empty ones inserted; the cheapest sequence of edits is a lightest derivation.
Its items say how far the turns are read and whose turn was last.  An agenda
pops items by their cost and then by their edits' letters: each edit can only
raise both, so an item is final when it is popped, and the search ends at its
goal.

Turns are ordered once, over many tasks, and searched in blocks of bounded
length.  A conversation that crosses blocks has a lightest derivation between
any two states in each of them; only these few, letters without texts, meet in
one task.  So one conversation may hold any share of all turns.

Results on odd input: a null role or text counts as one blank, so such a turn
is blank or needs another role.  Turns without a number come first; turns with
one number are ordered by role and text, so repeated rows are neighbours and
all but the first are deleted.  Rows without a conversation id are a
conversation of their own.  Texts of any length are read whole; an empty table
gives an empty result.  The input's other columns are never read.
"""

from __future__ import annotations

import hashlib
import heapq
import os
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eavcast.llm.tables import saved

WHITE_SPACE = "\x20\x09\x0a\x0b\x0c\x0d"

# Turns searched at once.
BLOCK = 1024

RELABEL, DELETE, INSERT, CUT_OFF = 3, 4, 3, 3

# Whose turn was last: nobody's yet, the system's, the user's or the assistant's.  A conversation may end in ENDS.
START, SYSTEM, USER, ASSISTANT = range(4)
ENDS = (START, ASSISTANT)
# The state behind a kept turn by the state before it and the role's first letter; others can't be kept.
KEPT = {(START, "s"): SYSTEM, (START, "u"): USER, (SYSTEM, "u"): USER, (USER, "a"): ASSISTANT, (ASSISTANT, "u"): USER}
# The state behind a turn with a role made to fit.
FITTED = {START: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}

SOUND_PAIRS = ("su", "ua", "au")

Path = tuple[int, str]  # cost, and one letter for each edit: K(eep), R(elabel), D(elete), I(nsert)


def lightest_paths(turns: list[tuple[str, str]], entry: int, last: bool) -> dict[int, Path]:
    """The cheapest edits that read all ``turns`` from state ``entry``, by the state behind them; the least letters on ties.

    ``turns``: the first letter of the role, and the fault.  If these are the
    ``last`` turns of the conversation, insertions may follow them, and only the
    best path to an end is returned.  Otherwise, insertions belong to the turn
    behind them.
    """
    agenda, final, n = [(0, "", 0, entry)], set(), len(turns)
    found: dict[int, Path] = {}
    while agenda:
        cost, letters, read, state = heapq.heappop(agenda)
        if (read, state) in final:
            continue
        final.add((read, state))
        if read == n:
            if not last:
                found[state] = (cost, letters)
                continue
            if state in ENDS:
                return {state: (cost, letters)}
        if read < n or last:
            heapq.heappush(agenda, (cost + INSERT, letters + "I", read, FITTED[state]))
        if read < n:
            initial, fault = turns[read]
            heapq.heappush(agenda, (cost + DELETE, letters + "D", read + 1, state))
            if fault in ("", "truncated"):
                cost += CUT_OFF * (fault == "truncated")
                heapq.heappush(agenda, (cost + RELABEL, letters + "R", read + 1, FITTED[state]))
                if (kept := KEPT.get((state, initial))) is not None:
                    heapq.heappush(agenda, (cost, letters + "K", read + 1, kept))
    return found


STRETCH = ("conversation string, starts array<long>, sizes array<int>, blank long, duplicate long, truncated long, "
           "illegal long, turns long, low long, high long, first string, last string, "
           "paths array<struct<entry: int, exit: int, cost: long, edits: string>>")
COUNTS = ["blank", "duplicate", "truncated", "illegal", "turns"]


def describe_stretch(rows: pd.DataFrame, whole: bool) -> dict:
    """Counts and lightest paths of neighbouring turns of one conversation; ``whole`` if it has no others."""
    initials, faults = rows["initial"].tolist(), rows["fault"].tolist()
    numbers = [int(t) for t in rows["turn"] if t is not None]
    turns = list(zip(initials, faults))
    paths = [(entry, out, *path) for entry in ([START] if whole else range(4))
             for out, path in lightest_paths(turns, entry, whole).items()]
    return {"conversation": rows["conversation"].iloc[0], "starts": [int(rows["at"].iloc[0])], "sizes": [len(rows)],
            **{name: faults.count(name) for name in COUNTS[:3]},
            "illegal": sum(a + b not in SOUND_PAIRS for a, b in zip(initials, initials[1:])), "turns": len(set(numbers)),
            "low": numbers[0] if numbers else None, "high": numbers[-1] if numbers else None,
            "first": initials[0], "last": initials[-1], "paths": paths}


def describe_block(block: pd.DataFrame) -> pd.DataFrame:
    """One row per conversation in a block of turns.  The first and last one may go on in other blocks."""
    block = block.sort_values("at", ignore_index=True)
    names = block["conversation"]
    begins = [0, *(k for k in range(1, len(block)) if names[k] != names[k - 1]), len(block)]
    return pd.DataFrame([describe_stretch(block.iloc[a:b], 0 < a and b < len(block)) for a, b in zip(begins, begins[1:])])


def join_stretches(parts: pd.DataFrame) -> pd.DataFrame:
    """One conversation from its stretches: a derivation joins theirs where one's last state is the next one's first."""
    parts = parts.assign(order=[s[0] for s in parts["starts"]]).sort_values("order")
    settled: list[str] = []
    reached: dict[int, Path] = {START: (0, "")}
    total = dict.fromkeys(COUNTS, 0)
    before = None
    for part in parts.to_dict("records"):
        joined = [(reached[p["entry"]][0] + p["cost"], reached[p["entry"]][1] + p["edits"], p["exit"])
                  for p in part["paths"] if p["entry"] in reached]
        reached = {}
        for cost, edits, state in sorted(joined, reverse=True):
            reached[state] = (cost, edits)
        # Edits that all paths share are put aside, so the letters at hand stay few.
        common = os.path.commonprefix([edits for _, edits in reached.values()])
        settled.append(common)
        reached = {s: (cost, edits[len(common):]) for s, (cost, edits) in reached.items()}
        for name in COUNTS:
            total[name] += part[name]
        if before is not None:
            total["illegal"] += before["last"] + part["first"] not in SOUND_PAIRS
            if pd.notna(before["high"]) and before["high"] == part["low"]:
                total["turns"] -= 1
        before = part
    endings = [(cost + c, edits + e) for s, (cost, edits) in reached.items() for c, e in lightest_paths([], s, True).values()]
    cost, edits = min(endings)
    lows, highs = parts["low"].dropna(), parts["high"].dropna()
    return pd.DataFrame([{
        **parts.iloc[0].to_dict(), **total, "starts": [s[0] for s in parts["starts"]], "sizes": [s[0] for s in parts["sizes"]],
        "low": lows.min() if len(lows) else None, "high": highs.max() if len(highs) else None, "last": before["last"],
        "paths": [(START, START, cost, "".join(settled) + edits)]}])[[c.split(":")[0] for c in parts.columns if c != "order"]]


def places_of_edits(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """One row per turn of the repaired conversations: the row it comes from, its place, and its role if that is new."""
    for batch in batches:
        names, found = [], []
        for name, starts, sizes, edits in zip(batch["conversation"], batch["starts"], batch["sizes"], batch["edits"]):
            letters = np.frombuffer(edits.encode(), "S1")
            rows = np.concatenate([np.arange(a, a + n) for a, n in zip(starts, sizes)])
            # An inserted turn is told to the row behind it, or to the last one.
            read = np.cumsum(letters != b"I") - (letters != b"I")
            left = letters != b"D"
            place = np.arange(left.sum())
            # Only a system turn makes the number of turns odd, and users speak first behind it.
            role = np.where((place - len(place) % 2) % 2 == 0, "user", "assistant").astype(object)
            role[letters[left] == b"K"] = None
            names.append(np.full(len(place), name, object))
            found.append((rows[np.minimum(read[left], len(rows) - 1)], place, letters[left].astype(str).astype(object), role))
        if found:
            at, place, edit, role = map(np.concatenate, zip(*found))
            yield pd.DataFrame({"conversation": np.concatenate(names), "at": at, "place": place, "edit": edit, "new_role": role})


def repair(turns: DataFrame, *, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
           text_col: str = "text") -> tuple[DataFrame, DataFrame]:
    """What is wrong with each conversation and what its repair costs, and the turns of the repaired conversations.

    The first table has the id, ``gaps`` (numbers missing between the first and
    last turn), ``blank``, ``duplicate`` and ``truncated`` turns (the first that
    holds of each turn), ``illegal`` (neighbours whose roles can't follow each
    other), ``cost`` and ``edits`` (a letter each: K, R, D or I).  The second
    one has the id, ``place`` (from 0), ``edit``, ``role`` and ``text``.
    """
    kind = turns.schema[id_col].dataType.simpleString()
    read = turns.select(F.col(id_col).cast("string").alias("conversation"), F.col(turn_col).cast("long").alias("turn"),
                        *(F.coalesce(F.col(c), F.lit(" ")).alias(name) for c, name in ((role_col, "role"), (text_col, "text"))))
    order = [F.asc_nulls_first("conversation"), F.asc_nulls_first("turn"), "role"]
    # Partition bounds are sampled on the driver, so they have only the texts' beginnings.
    ordered = saved(read.repartitionByRange(*order, F.substring("text", 1, 50)).sortWithinPartitions(*order, "text")
                    .withColumn("at", F.monotonically_increasing_id()), "ordered_turns")
    firsts = (ordered.groupBy("conversation", "role", F.sha2("text", 256)).agg(F.min("at").alias("at"))
              .select("at", F.lit(True).alias("first")))
    ending = F.rtrim("text", F.lit(WHITE_SPACE))
    fault = F.when(ending == "", "blank").when(~F.substring(ending, -1, 1).isin(".", "!", "?"), "truncated").otherwise("")
    judged = ordered.select("conversation", "at", F.col("turn").cast("string").alias("turn"),
                            F.substring("role", 1, 1).alias("initial"), fault.alias("fault")).join(firsts, "at", "left")
    repeated = F.col("first").isNull() & (F.col("fault") != "blank")
    judged = judged.withColumn("fault", F.when(repeated, "duplicate").otherwise(F.col("fault"))).drop("first")
    stretches = saved(judged.groupBy(F.expr(f"at DIV {BLOCK}")).applyInPandas(describe_block, STRETCH), "turn_stretches")
    whole = F.size("paths") == 1
    joined = stretches.where(~whole).groupBy("conversation").applyInPandas(join_stretches, STRETCH)
    repaired = saved(stretches.where(whole).union(joined).withColumns(
        {"cost": F.col("paths")[0]["cost"], "edits": F.col("paths")[0]["edits"]}), "repaired_conversations")
    conversations = repaired.select(
        F.col("conversation").cast(kind).alias(id_col), F.coalesce(F.expr("high - low + 1 - turns"), F.lit(0)).alias("gaps"),
        "blank", "duplicate", "truncated", "illegal", "cost", "edits")
    places = (repaired.select("conversation", "starts", "sizes", "edits")
              .mapInPandas(places_of_edits, "conversation string, at long, place long, edit string, new_role string"))
    new_turns = places.join(ordered.select("at", "role", "text"), "at").select(
        F.col("conversation").cast(kind).alias(id_col), "place", "edit", F.coalesce("new_role", "role").alias("role"),
        F.when(F.col("edit") == "I", "").otherwise(F.col("text")).alias("text"))
    return conversations, new_turns


def content_digests(turns: DataFrame, *, id_col: str = "conv_id") -> DataFrame:
    """The SHA-256 of each repaired conversation's turns, written ``role:text`` in lines; tells whether two are equal.

    A conversation's texts pass through one task in their order, never all in memory.
    """
    kind = turns.schema[id_col].dataType.simpleString()
    lines = turns.select(F.col(id_col).cast("string").alias("conversation"), "place", F.concat("role", F.lit(":"), "text").alias("line"))

    def digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        name, running = None, None
        for batch in batches:
            done = []
            for conversation, place, line in zip(batch["conversation"], batch["place"], batch["line"]):
                if place == 0:
                    if running:
                        done.append((name, running.hexdigest()))
                    name, running = conversation, hashlib.sha256(line.encode())
                else:
                    running.update(b"\n" + line.encode())
            yield pd.DataFrame(done, columns=["conversation", "sha256"])
        if running:
            yield pd.DataFrame([(name, running.hexdigest())], columns=["conversation", "sha256"])

    return (lines.repartition("conversation").sortWithinPartitions("conversation", "place")
            .mapInPandas(digest, "conversation string, sha256 string")
            .select(F.col("conversation").cast(kind).alias(id_col), "sha256"))
