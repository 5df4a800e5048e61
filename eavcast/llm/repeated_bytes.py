"""Removal of long byte strings that occur more than once in a corpus.

Every window of ``length`` bytes belongs to an anchor, the place in it whose
32 bytes hash lowest, so equal windows have equal anchors.  Windows that follow
each other with one anchor form a segment.  An anchor found once holds no
repeat, so most segments go after their anchors are counted.  Segments that are
equal as wholes are repeats; where a text repeats one segment over and over, as
in a long run of blanks, all but the first are written as one.  What is left are
segments that share their anchor but not all their bytes, the borders of repeats.

Those are resolved by merging the orders of their suffixes as Burrows-Wheeler
transforms are merged.  All suffixes start out interleaved as they came.  Each
step puts one more byte in front and divides the present order stably by that
byte, which gives the next order without comparing suffixes; the common prefix
of two neighbours is one more than the least in between before.  Neighbours
with ``length`` bytes in common are repeats.  An anchor with very many
different surroundings is resolved in blocks, and windows that no other one in
their block equals are then compared across blocks by their hashes.

Results on odd input: a null or empty text has no bytes; texts of any length
are read whole; rows with the same id and text are copies of each other, so
their long strings go from both; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eavcast.llm.tables import packed, saved, slices, unpacked

# Bytes that an anchor's hash covers.
GRAM = 32

# Texts are searched in pieces of so many window starts, so positions fit beside hashes.
PIECE = 1 << 20
_PLACE = np.uint64((1 << 24) - 1)
_MIX = np.uint64(0x9E3779B97F4A7C15)
_BASE = 0xD6E8FEB86659FD93

# Stands for what lies outside a text; no UTF-8 text holds this byte.
OUTSIDE = 0xFF

# Borders resolved together in one task.
BLOCK_ROWS = 20_000

# Segments or borders that a task holds before it passes them on, and bytes of texts that are cut together.
ROWS_AT_ONCE = 20_000
BYTES_AT_ONCE = 4 << 20


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, np.uint64(base))
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


class Segmenter:
    """Cuts texts into segments of windows with one anchor."""

    def __init__(self, length: int) -> None:
        self._length = length
        self._grow(1 << 12)

    def _grow(self, n: int) -> None:
        self._up, self._down = _powers(_BASE, n), _powers(pow(_BASE, -1, 1 << 64), n)

    def cut(self, text: bytes) -> Iterator[np.ndarray]:
        """Per piece of the text: first and last window start, anchor's place, anchor and hash of the whole, as columns.

        Of equal segments in a row, the second reaches to the end of the last.
        """
        for at in range(0, max(0, len(text) - self._length + 1), PIECE):
            yield self._piece(np.frombuffer(text, np.uint8)[at:at + PIECE + self._length - 1]) + np.array([[at], [at], [at], [0], [0]])

    def grams(self, own: np.ndarray) -> np.ndarray:
        made = (own.astype(np.uint64) + np.uint64(1)) * _MIX
        for step in (1, 2, 4, 8, 16):
            made = (made[:-step] ^ (made[:-step] >> np.uint64(31))) * _MIX + made[step:]
        made ^= made >> np.uint64(29)
        made *= _MIX
        return made ^ (made >> np.uint64(32))

    def hashes(self, grams: np.ndarray, first: np.ndarray, end: np.ndarray) -> np.ndarray:
        """A hash of the bytes from ``first`` to ``end`` each, equal wherever they lie."""
        if len(grams) >= len(self._up):
            self._grow(2 * len(grams))
        summed = np.append(np.uint64(0), np.cumsum(grams * self._up[:len(grams)], dtype=np.uint64))
        return (summed[end - GRAM + 1] - summed[first]) * self._down[first]

    def _piece(self, own: np.ndarray) -> np.ndarray:
        grams = self.grams(own)
        width = self._length - GRAM + 1
        keys = (grams & ~_PLACE) | np.arange(len(grams), dtype=np.uint64)
        # Least key of each run of `width`: the end of one block and the start of the next.
        padded = np.full(-(-len(keys) // width) * width, np.iinfo(np.uint64).max)
        padded[:len(keys)] = keys
        blocks = padded.reshape(-1, width)
        forward = np.minimum.accumulate(blocks, axis=1).ravel()
        backward = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
        starts = len(keys) - width + 1
        place = (np.minimum(backward[:starts], forward[width - 1:width - 1 + starts]) & _PLACE).astype(np.int64)
        first = np.flatnonzero(np.append(True, place[1:] != place[:-1]))
        last = np.append(first[1:], starts) - 1
        at = place[first]
        # Equal bytes around an anchor make equal segments only if they lie alike around it.
        whole = self.hashes(grams, first, last + self._length) ^ ((at - first).astype(np.uint64) * _MIX)
        again = np.append(False, (whole[1:] == whole[:-1]) & (grams[at[1:]] == grams[at[:-1]]))
        kept = np.flatnonzero(~(again & np.append(False, again[:-1])))
        last = last[np.append(kept[1:], len(first)) - 1]
        first, at, whole = first[kept], at[kept], whole[kept]
        return np.stack([first, last, at, grams[at].view(np.int64), whole.view(np.int64)])


def merge_orders(groups: np.ndarray, around: np.ndarray, length: int) -> np.ndarray:
    """For each row and start from ``length - GRAM`` bytes before the anchor up to it: do others in its group hold the same window?

    ``around`` has the bytes around each row's anchor, from the first of those starts to ``length`` bytes behind the anchor.
    """
    before = length - GRAM
    repeated = np.zeros((len(groups), before + 1), bool)
    columns = np.ascontiguousarray(around.T)
    order = np.argsort(groups, kind="stable")
    common = np.zeros(len(order) + 1, np.int32)  # with the suffix before it in the order; 0 at the ends
    for start in range(around.shape[1] - 1, -1, -1):
        key = groups[order] << 8 | columns[start][order]
        moved = np.argsort(key, kind="stable")
        alike = np.flatnonzero(key[moved[1:]] == key[moved[:-1]]) + 1
        made = np.zeros(len(order) + 1, np.int32)
        if len(alike):
            made[alike] = np.minimum.reduceat(common, np.stack([moved[alike - 1] + 1, moved[alike] + 1], 1).ravel())[::2] + 1
        order, common = order[moved], made
        best = np.maximum(common[:-1], common[1:])
        if start <= before:
            repeated[order[best >= length], start] = True
        # Suffixes that can't reach the length in the steps left take no further part.
        stay = np.flatnonzero(best + start >= length)
        if len(stay) < 0.9 * len(order):
            if not len(stay):
                break
            common = np.append(np.minimum.reduceat(common[:stay[-1] + 1], np.append(0, stay[:-1] + 1)), 0).astype(np.int32)
            common[0] = 0
            order = order[stay]
    return repeated


def _runs(flags: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, first and last column of each run of true values."""
    edges = np.diff(np.pad(flags, ((0, 0), (1, 1))).astype(np.int8), axis=1)
    row, first = np.nonzero(edges == 1)
    return row, first, np.nonzero(edges == -1)[1] - 1


def repeated_spans(docs: DataFrame, length: int) -> DataFrame:
    """(``id``, ``first``, ``end``): spans of bytes covered by windows that occur more than once; they may overlap."""
    before = length - GRAM

    def segment(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        segmenter = Segmenter(length)
        found, waiting = [], 0
        for batch in batches:
            for row, text in zip(batch["row"], batch["text"]):
                for piece in segmenter.cut((text or "").encode()):
                    found.append(np.vstack([piece, np.full(piece.shape[1], row)]))
                    waiting += piece.shape[1]
                    if waiting >= ROWS_AT_ONCE:
                        yield pd.DataFrame(np.concatenate(found, axis=1).T, columns=columns)
                        found, waiting = [], 0
        if found:
            yield pd.DataFrame(np.concatenate(found, axis=1).T, columns=columns)

    columns = ["first", "last", "at", "anchor", "whole", "row"]
    every = saved(docs.mapInPandas(segment, ", ".join(f"{c} long" for c in columns)), "segments")
    several = every.groupBy("anchor").agg(F.count("*").alias("times")).where("times > 1").select("anchor")
    segments = saved(every.join(several, "anchor"), "shared_segments")
    same = segments.groupBy("anchor", "whole").agg(
        F.count("*").alias("times"), F.min(F.struct("row", "at", "first", "last")).alias("one"))
    equal = (segments.join(same.where("times > 1").select("anchor", "whole"), ["anchor", "whole"])
             .select("row", "first", (F.col("last") + length).alias("end")))
    kinds = same.groupBy("anchor").agg(F.count("*").alias("kinds")).where("kinds > 1")
    borders = same.join(kinds, "anchor").select(
        "anchor", "one.*", (F.col("times") == 1).alias("open"),
        F.expr(f"pmod(whole, CAST(ceil(kinds / {BLOCK_ROWS}) AS BIGINT))").alias("block"), (F.col("kinds") > BLOCK_ROWS).alias("cut"))
    borders = saved(borders, "borders")
    tasks = borders.count() // BLOCK_ROWS + 1

    def take(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found = []
        for batch in batches:
            for row, text, places in zip(batch["row"], batch["text"], batch["places"]):
                own = bytes([OUTSIDE]) * before + unpacked(text) + bytes([OUTSIDE]) * length
                for p in places:
                    found.append({**p, "row": row, "around": own[p["at"]:p["at"] + before + length]})
                    if len(found) >= ROWS_AT_ONCE:
                        yield pd.DataFrame(found)
                        found = []
        if found:
            yield pd.DataFrame(found)

    by_row = borders.groupBy("row").agg(F.collect_list(F.struct("at", "first", "last", "anchor", "block", "open", "cut")).alias("places"))
    around = docs.select("row", packed("text").alias("text")).join(by_row, "row").select("row", "text", "places").mapInPandas(
        take, "at long, first long, last long, anchor long, block long, open boolean, cut boolean, row long, around binary")

    def resolve(own: pd.DataFrame) -> pd.DataFrame:
        groups = own.groupby(["anchor", "block"], sort=False).ngroup().to_numpy()
        bytes_around = np.frombuffer(b"".join(own["around"]), np.uint8).reshape(len(own), -1)
        repeated = merge_orders(groups, bytes_around, length)
        # A row's own windows are those between its first and last start; the others belong to other anchors.
        start = own["at"].to_numpy()[:, None] - before + np.arange(before + 1)
        mine = (start >= own["first"].to_numpy()[:, None]) & (start <= own["last"].to_numpy()[:, None])
        row, a, b = _runs(repeated & mine & own["open"].to_numpy()[:, None])
        found = pd.DataFrame({"row": own["row"].to_numpy()[row], "first": start[row, a], "end": start[row, b] + length})
        # Of an anchor in several blocks, windows that are single here may have an equal one elsewhere.
        cut = np.flatnonzero(own["cut"].to_numpy())
        if len(cut):
            segmenter, parts = Segmenter(length), []
            for k in cut:
                columns = np.flatnonzero(mine[k])
                hashed = segmenter.hashes(segmenter.grams(bytes_around[k]), columns, columns + length)
                parts.append(pd.DataFrame({"row": own["row"].iat[k], "first": start[k, columns], "end": start[k, columns] + length,
                                           "anchor": own["anchor"].iat[k], "window": hashed.view(np.int64)}))
            found = pd.concat([found, *parts])
        for c in ("anchor", "window"):
            found[c] = found[c].astype("Int64") if c in found else pd.array([None] * len(found), "Int64")
        return found[["row", "first", "end", "anchor", "window"]]

    resolved = saved((around.groupBy(F.expr(f"pmod(xxhash64(anchor, block), {tasks})").alias("task"))
                .applyInPandas(resolve, "row long, first long, end long, anchor long, window long")), "resolved")
    single = resolved.where("window IS NOT NULL")
    twice = single.groupBy("anchor", "window").agg(F.count("*").alias("times")).where("times > 1").select("anchor", "window")
    across = single.join(twice, ["anchor", "window"]).select("row", "first", "end")
    return equal.union(resolved.where("window IS NULL").select("row", "first", "end")).union(across)


def remove_repeats(docs: DataFrame, *, length: int = 400, id_col: str = "doc_id", text_col: str = "text",
                   carry: Sequence[str] = ()) -> DataFrame:
    """One row per input row: the id, the columns named in ``carry``, ``kept`` (the remaining bytes), ``n_bytes``, ``n_removed`` and ``n_spans`` (runs removed).

    A byte is removed if a string of ``length`` bytes that covers it also starts anywhere else in the corpus.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.struct(id_col, *carry).alias("carried")).withColumn("row", F.xxhash64("id", "text"))
    spans = repeated_spans(rows.select("row", "text"), length)
    by_row = spans.groupBy("row").agg(F.collect_set(F.struct("first", "end")).alias("spans"))

    def remove(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in (part for whole in batches for part in slices(whole, "text", BYTES_AT_ONCE, ROWS_AT_ONCE)):
            out = []
            for text, own in zip(batch["text"], batch["spans"]):
                whole, kept, done, runs, removed = unpacked(text), [], 0, 0, 0
                reached = -1
                for first, end in sorted((s["first"], s["end"]) for s in (own if own is not None else ())):
                    runs += first > reached
                    kept.append(whole[done:max(done, first)])
                    removed += end - max(done, first) if end > done else 0
                    done = reached = max(done, end)
                out.append((b"".join([*kept, whole[done:]]), len(whole), removed, runs))
            made = pd.DataFrame(out, columns=["kept", "n_bytes", "n_removed", "n_spans"])
            yield pd.concat([batch[["carried"]].reset_index(drop=True), made], axis=1)

    kind = rows.schema["carried"].dataType.simpleString()
    return rows.withColumn("text", packed("text")).join(by_row, "row", "left").select("carried", "text", "spans").mapInPandas(
        remove, f"carried {kind}, kept binary, n_bytes long, n_removed long, n_spans long").select(
            "carried.*", "kept", "n_bytes", "n_removed", "n_spans")
