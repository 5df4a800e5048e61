"""Groups of documents whose word shingles overlap, by partitioning the universe of shingles.

Most documents share too few shingles with any other to be linked.  A first
pass finds how many shingles of each document occur in no other one, in half of
the universe; beyond a quarter of the set, no partner can reach the similarity.
Those that are left are counted once more, among themselves and in the whole
universe.  No two sets have more in common than either has shingles that others
hold, which tells apart most of the loose variants of one text before they pair.

The rest are put into families that no link leaves, by the pigeonhole principle.
For each band of set sizes the universe is hashed into segments, one more than
two similar sets can differ in; so at least one segment holds the same shingles
in both.  A set needn't look up its emptiest segments, which many sets share, if
it looks up as many others with one difference allowed: those are indexed with
every shingle left out once.  Sets that meet anywhere are of one family.

The sets of a family are then compared with each other, a large family's in
blocks of limited size.  A task tells most pairs apart by small sketches,
verifies the others exactly, skips sets that it has already linked, and returns
no more links than connect its sets.  So neither copies nor loose variants of
one text are ever written out as pairs.

Results on odd input: a null or empty text has no shingles and links with
nothing; shorter texts than a shingle are one shingle; texts of any length are
read whole.  There is one row per id, and none for rows without one: where an id
is repeated, ``n_shingles`` is that of its largest text and the links of all its
texts count.  An empty table gives an empty result.  The input's other columns are never read.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eavcast.llm.components import components
from eavcast.llm.tables import packed, saved, slices, unpacked

# Words whose hashes a worker keeps; a full cache is emptied.
CACHE_ENTRIES = 200_000

_LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))
_MIX = np.uint64(0x9E3779B97F4A7C15)

# In the owners of the first pass: a shingle that several documents of one batch hold.
SHARED = 0xFFFF

# Documents whose shingles are dealt out together, at most, and the length of their texts, also if packed.
BATCH_ROWS = 4096
BATCH_CHARS = 6 << 20
BATCH_PACKED = 2 << 20

# Texts whose shingles are counted in one range of the universe, by their length.
RANGE_CHARS = 16 << 20

# Listed keys that a task compares at once.
KEYS_AT_ONCE = 2_000_000

# Sets that have the same least shingle in one of so many orders are put into one family to begin with.
ORDERS = 8

# Sets of a family that a task compares with as many others, and their shingles.
BLOCK_SETS = 8192
BLOCK_SHINGLES = 4_000_000


class WordHashes(dict):
    def __missing__(self, word: bytes) -> int:
        value = xxhash.xxh3_64_intdigest(word)
        if len(self) >= CACHE_ENTRIES:
            self.clear()
        self[word] = value
        return value


def shingle_set(text: str | bytes | None, size: int, hashes: WordHashes) -> np.ndarray:
    """Sorted 64-bit hashes of the text's distinct runs of ``size`` words; of all its words if there are fewer."""
    words = (text if isinstance(text, bytes) else (text or "").encode()).translate(_LOWER).split()
    own = np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words))
    size = min(size, len(own))
    if not size:
        return own
    made = np.full(len(own) - size + 1, size, np.uint64)
    for k in range(size):
        made = (made ^ own[k:len(own) - size + 1 + k]) * _MIX
        made ^= made >> np.uint64(29)
    made.sort()
    return made[_changes(made)]


def _changes(ordered: np.ndarray) -> np.ndarray:
    """Whether each value differs from the one before it."""
    out = np.ones(len(ordered), bool)
    np.not_equal(ordered[1:], ordered[:-1], out=out[1:])
    return out


class SizeBands:
    """Bands of set sizes, and how many segments and differences two similar sets of neighbouring bands have."""

    def __init__(self, percent: int) -> None:
        self._percent = percent

    def of(self, size: int) -> int:
        """Each band reaches to just under ``100 / percent`` times its start, so similar sets are one band apart at most."""
        return int(np.searchsorted(self._starts(size), size, side="right")) - 1

    def _starts(self, upto: int) -> list[int]:
        starts = [1]
        while starts[-1] <= upto:
            starts.append(max(starts[-1] + 1, starts[-1] * 100 // self._percent))
        return starts

    def scheme(self, band: int) -> tuple[int, int, int]:
        """Segments, the sum of allowances they need, and every how many segments one allows a difference.

        The smaller of two similar sets lies in ``band``.
        """
        starts = [1]
        while len(starts) <= band + 1:
            starts.append(max(starts[-1] + 1, starts[-1] * 100 // self._percent))
        small = starts[band + 1] - 1
        large = small * 100 // self._percent
        needed = (small + large) * (100 - self._percent) // (100 + self._percent) + 1
        return (needed, needed, 3) if needed > 8 else (-(-needed // 2), needed, 1)


def _segments(own: np.ndarray, band: int, count: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each shingle's segment, each segment's size and a sum of hashes that stands for its shingles."""
    mixed = (own ^ np.uint64(band + 1)) * _MIX
    place = ((mixed >> np.uint64(32)) % np.uint64(count)).astype(np.int64)
    total = np.zeros(count, np.uint64)
    np.add.at(total, place, mixed)
    return place, np.bincount(place, minlength=count), total


def places(keys: np.ndarray, ranges: int) -> np.ndarray:
    """Where keys are listed: the upper half says in which range, the lower half is compared there."""
    dealt = (keys >> np.uint64(33)) * np.uint64(ranges) >> np.uint64(31)
    return (dealt << np.uint64(32) | (keys * _MIX) >> np.uint64(32)).astype(np.int64)


def allowances(needed: int, loose: np.ndarray, whole_cost: np.ndarray, fewer_cost: np.ndarray) -> np.ndarray:
    """How many differences less one each segment allows, 0 to 2 and ``needed`` in all, at a low cost.

    Only ``loose`` segments can allow 2.  Each that does so at a low cost lets a costly one be left out.
    """
    allowance = np.ones(len(loose), np.int64)
    spare = needed - len(loose)
    double = np.flatnonzero(loose)
    double = double[np.argsort((whole_cost + fewer_cost)[double], kind="stable")]
    allowance[double[:spare]] = 2
    double = double[spare:]
    skip = np.argsort(-whole_cost, kind="stable")[:len(double)]
    skip = skip[allowance[skip] == 1]
    double = double[~np.isin(double, skip)][:len(skip)]
    skip = skip[:len(double)]
    pays = whole_cost[skip] > fewer_cost[double]
    allowance[skip[pays]], allowance[double[pays]] = 0, 2
    return allowance


def signatures(own: np.ndarray, bands: SizeBands) -> tuple[np.ndarray, np.ndarray]:
    """The keys under which a set is listed, and whether it looks for others there."""
    keys, looks = [], []
    home = bands.of(len(own))
    for band in {home, max(0, home - 1)}:
        count, needed, every = bands.scheme(band)
        place, sizes, total = _segments(own, band, count)
        names = (np.arange(count, dtype=np.uint64) + np.uint64(band << 32)) * _MIX
        # A segment and the same one with a shingle left out may meet each other.
        whole = (total ^ names) * _MIX
        loose = np.arange(count) % every == 0
        left_out = loose[place]
        at = place[left_out]
        fewer = ((total[at] - (own[left_out] ^ np.uint64(band + 1)) * _MIX) ^ names[at]) * _MIX
        if band == home:
            # The fewer shingles a segment has, the more sets share it.
            allowance = allowances(needed, loose, 4.0 ** -sizes, np.bincount(at, 4.0 ** (1 - sizes[at]), minlength=count))
        else:
            allowance = np.zeros(count, np.int64)
        keys += [whole, fewer]
        looks += [allowance > 0, allowance[at] == 2]
    return np.concatenate(keys), np.concatenate(looks)


def dealt_shingles(docs: DataFrame, size: int, ranges: int, halves: int = 1) -> DataFrame:
    """The shingles in one or both halves of the universe, dealt out to ranges, with the documents that hold them.

    Each batch tells one range, chosen by its ids, the sizes and hashes of all its sets.
    """

    is_packed = dict(docs.dtypes)["text"] == "binary"

    def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hashes = WordHashes()
        for whole in batches:
            for batch in slices(whole, "text", BATCH_PACKED if is_packed else BATCH_CHARS, BATCH_ROWS):
                sets = [shingle_set(unpacked(t) if is_packed else t, size, hashes) for t in batch["text"]]
                n = np.array([len(s) for s in sets])
                same = np.array([xxhash.xxh3_64_intdigest(s.tobytes()) for s in sets], np.uint64).view(np.int64)
                every = np.concatenate(sets)
                counted = every >> np.uint64(63) < halves
                # Hashes and owners are sorted as one number, for which the hash's lowest bits give way.
                every = every[counted] >> np.uint64(16) << np.uint64(16) | np.repeat(np.arange(len(sets), dtype=np.uint64), n)[counted]
                every.sort()
                new = _changes(every >> np.uint64(16))
                owner = np.where(np.append(new[1:], True)[:len(new)], every & np.uint64(0xFFFF), SHARED)[new].astype("<u2")
                every = every[new]
                # The hash's upper part says where a shingle goes, the lower part is compared there.
                dealt = ((every >> np.uint64(32)) * np.uint64(ranges) >> np.uint64(30 + halves)).astype(np.int64)
                cuts = np.searchsorted(dealt, np.arange(ranges + 1))
                low = (every >> np.uint64(16)).astype("<u4")
                ids, rows = batch["id"].to_numpy(), []
                told = xxhash.xxh3_64_intdigest(ids.tobytes()) % ranges
                for k, (a, b) in enumerate(zip(cuts, cuts[1:])):
                    if k == told:
                        rows.append((k, low[a:b].tobytes(), owner[a:b].tobytes(), ids, n, same))
                    elif a < b:
                        here, single = owner[a:b].copy(), owner[a:b] != SHARED
                        present, here[single] = np.unique(here[single], return_inverse=True)
                        rows.append((k, low[a:b].tobytes(), here.tobytes(), ids[present], None, None))
                yield pd.DataFrame(rows, columns=["range", "hashes", "owners", "ids", "sizes", "sames"])

    return docs.mapInPandas(deal, "range int, hashes binary, owners binary, ids array<long>, sizes array<long>, sames array<long>")


def rare_shingles(docs: DataFrame, size: int, ranges: int, halves: int = 1) -> DataFrame:
    """(``id``, ``n``, ``same``, ``alone``, ``several``): each set's size and hash, and how many shingles in so many halves of the universe no other document has.

    ``several`` tells that the id has different sets; ``alone`` is then of all of them.
    """

    def by_id(values: np.ndarray) -> Iterator[tuple[int, bytes]]:
        """The columns of ``values``, whose first row holds ids, dealt out by them."""
        dealt = (values[0].view(np.uint64) * _MIX >> np.uint64(32)) % np.uint64(ranges)
        order = np.argsort(dealt, kind="stable")
        cuts = np.searchsorted(dealt[order], np.arange(ranges + 1, dtype=np.uint64))
        for k in np.flatnonzero(np.diff(cuts)):
            yield int(k), values[:, order[cuts[k]:cuts[k + 1]]].tobytes()

    def count(own: pd.DataFrame) -> pd.DataFrame:
        starts = np.cumsum([0, *map(len, own["ids"])])
        every = []
        for hashes, owners, start in zip(own["hashes"], own["owners"], starts):
            owner = np.frombuffer(owners, "<u2").astype(np.uint64)
            owner = np.where(owner == SHARED, 0, owner + np.uint64(start + 1))
            every.append(np.frombuffer(hashes, "<u4").astype(np.uint64) << np.uint64(32) | owner)
        every = np.concatenate(every)
        every.sort()
        new = _changes(every >> np.uint64(32))
        alone = every[new & np.append(new[1:], True)[:len(new)]] & np.uint64(0xFFFFFFFF)
        alone = np.bincount(alone.astype(np.int64), minlength=starts[-1] + 1)[1:]
        ids = np.concatenate(own["ids"].to_numpy())
        rows = [(k, v, None) for k, v in by_id(np.stack([ids, alone])[:, alone > 0])]
        told = own[own["sizes"].notna()]
        if len(told):
            rows += [(k, None, v) for k, v in by_id(np.stack([np.concatenate(told[c].to_numpy()) for c in ("ids", "sizes", "sames")]))]
        return pd.DataFrame(rows, columns=["part", "counts", "sets"])

    def total(own: pd.DataFrame) -> pd.DataFrame:
        ids, n, same = np.concatenate([np.frombuffer(s, np.int64).reshape(3, -1) for s in own["sets"].dropna()], axis=1)
        sets = pd.DataFrame({"id": ids, "n": n, "same": same, "filled": np.where(n > 0, same, np.iinfo(np.int64).max)})
        sets = sets.groupby("id").agg(n=("n", "max"), same=("same", "max"), least=("filled", "min")).reset_index()
        alone = np.zeros(len(sets), np.int64)
        for counts in own["counts"].dropna():
            holder, lone = np.frombuffer(counts, np.int64).reshape(2, -1)
            np.add.at(alone, np.searchsorted(sets["id"], holder), lone)
        return sets.assign(alone=alone, several=sets["least"] < sets["same"])[["id", "n", "same", "alone", "several"]]

    counted = dealt_shingles(docs, size, ranges, halves).groupBy("range").applyInPandas(count, "part int, counts binary, sets binary")
    return counted.groupBy("part").applyInPandas(total, "id long, n long, same long, alone long, several boolean")


def least_shingles(own: np.ndarray) -> np.ndarray:
    """The set's least shingle in each of several orders, told apart by order."""
    orders = np.arange(1, ORDERS + 1, dtype=np.uint64) * _MIX
    return (((own[:, None] ^ orders) * _MIX).min(axis=0) ^ orders).view(np.int64)


def meetings(entries: DataFrame, size: int, percent: int, ranges: int, keys_at_once: int = KEYS_AT_ONCE) -> DataFrame:
    """Pairs (``a``, ``b``) of families that a listing of their sets' segments brings together.

    ``entries`` has ``text`` (packed) and ``family``.  Each family in a place is paired with the smallest one there.
    """

    def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hashes, bands = WordHashes(), SizeBands(percent)
        for whole in batches:
            for batch in slices(whole, "text", BATCH_PACKED, BATCH_ROWS):
                found = [signatures(shingle_set(unpacked(t), size, hashes), bands) for t in batch["text"]]
                keys, looks = np.concatenate([k for k, _ in found]), np.concatenate([w for _, w in found])
                family, number = np.unique(batch["family"], return_inverse=True)
                owner = np.repeat(number, [len(k) for k, _ in found]) << 1 | looks
                order = np.argsort(keys)
                keys, owner = keys[order], owner[order]
                listed = places(keys, ranges)
                cuts = np.searchsorted(listed >> 32, np.arange(ranges + 1))
                low, rows = listed.astype("<u4"), []
                for k in np.flatnonzero(np.diff(cuts)):
                    a, b = cuts[k], cuts[k + 1]
                    present, here = np.unique(owner[a:b] >> 1, return_inverse=True)
                    rows.append((k, low[a:b].tobytes(), (here << 1 | owner[a:b] & 1).astype("<u2").tobytes(), family[present].astype("<i8").tobytes()))
                yield pd.DataFrame(rows, columns=["range", "keys", "owners", "families"])

    def meet(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        own = pd.concat(list(parts), ignore_index=True)
        at_once = 1 + sum(map(len, own["keys"])) // 4 // keys_at_once
        for part in range(at_once):
            key, family, looks = [], [], []
            for k, o, f in zip(own["keys"], own["owners"], own["families"]):
                k, o = np.frombuffer(k, "<u4"), np.frombuffer(o, "<u2")
                here = k % np.uint32(at_once) == part
                key.append(k[here])
                family.append(np.frombuffer(f, "<i8")[o[here] >> 1])
                looks.append((o[here] & 1).astype(bool))
            key, family, looks = map(np.concatenate, (key, family, looks))
            if not len(key):
                continue
            order = np.argsort(key, kind="stable")
            key, family, looks = key[order], family[order], looks[order]
            first = np.flatnonzero(_changes(key))
            size_of = np.diff(np.append(first, len(key)))
            lowest = np.repeat(np.minimum.reduceat(family, first), size_of)
            apart = np.repeat(np.logical_or.reduceat(looks, first), size_of) & (family != lowest)
            yield pd.DataFrame({"a": family[apart], "b": lowest[apart]}).drop_duplicates()

    dealt = entries.mapInPandas(deal, "range int, keys binary, owners binary, families binary")
    return dealt.groupBy("range").applyInPandas(meet, "a long, b long").distinct()


def sketch(own: np.ndarray) -> np.ndarray:
    """For each remainder of the hashes, whether an odd number of shingles has it: at least two bits a shingle.

    Two sketches differ in at most as many bits as their sets differ in shingles.
    """
    bits = max(64, 1 << (2 * len(own)).bit_length())
    odd = np.bincount((own >> np.uint64(7)).astype(np.int64) & (bits - 1), minlength=bits) & 1
    return np.packbits(odd.astype(np.uint8), bitorder="little").view(np.uint64)


def folded(own: np.ndarray, words: int) -> np.ndarray:
    """The sketch that the same set has with fewer bits."""
    return np.bitwise_xor.reduce(own.reshape(-1, words), axis=0) if len(own) > words else own


def links_among(ids: np.ndarray, sets: list[np.ndarray], home: np.ndarray, slot: np.ndarray, percent: int) -> Iterator[tuple[int, int]]:
    """Links between similar sets, as many as connect them.

    Only pairs with a set that is at ``home`` count and, if there are two slots, only those of different slots.
    """
    n = np.array([len(s) for s in sets])
    order = np.argsort(n, kind="stable")
    ids, sets, home, slot, n = ids[order], [sets[i] for i in order], home[order], slot[order], n[order]
    two_slots = slot.min() < slot.max()
    group = np.unique(ids, return_inverse=True)[1]
    sketches = [sketch(s) for s in sets]
    words = np.array([len(s) for s in sketches])
    # A set is compared with those that are no smaller and not too large to be similar.
    ends = np.searchsorted(n, n * 100 // percent, side="right")
    for width in np.unique(words):
        start, stop = np.searchsorted(words, [width, width + 1])
        table = np.stack([folded(s, width) for s in sketches[start:ends[stop - 1]]])
        for x in range(start, stop):
            y = np.arange(x + 1, ends[x])
            y = y[(group[y] != group[x]) & (home[y] | home[x]) & ((slot[y] != slot[x]) | (not two_slots))]
            differ = np.bitwise_count(table[y - start] ^ table[x - start]).sum(axis=1, dtype=np.int64)
            likely = differ <= (n[x] + n[y]) * (100 - percent) // (100 + percent)
            y = y[likely][np.argsort(differ[likely], kind="stable")]
            while len(y):
                other, y = y[0], y[1:]
                common = len(np.intersect1d(sets[x], sets[other], assume_unique=True))
                if 100 * common >= percent * (n[x] + n[other] - common):
                    yield int(ids[x]), int(ids[other])
                    group[group == group[other]] = group[x]
                    y = y[group[y] != group[x]]


def links_in_families(entries: DataFrame, size: int, percent: int) -> DataFrame:
    """Links (``a``, ``b``) that connect the similar sets of each family.

    ``entries`` has ``id``, ``text`` (packed), ``n``, ``band`` and ``family``.  A large family has a pool for each band,
    in which the band's sets are at home and those of the next band are guests, and whose slots are compared two by two.
    """
    count, shingles = F.count("*"), F.sum("n")
    blocks = F.greatest(F.ceil(count / BLOCK_SETS), F.ceil(shingles / BLOCK_SHINGLES)).cast("int")
    # Few families can be large, so what is told about them is small.
    large = entries.groupBy("family").agg(blocks.alias("blocks")).where("blocks > 1").select("family")
    pools = entries.select("family", "n", "band").join(F.broadcast(large), "family").select(
        "family", "n", F.explode(F.array("band", F.col("band") - 1)).alias("pool")).groupBy("family", "pool").agg(blocks.alias("slots"))
    pools = pools.groupBy("family").agg(F.map_from_entries(F.collect_list(F.struct("pool", "slots"))).alias("slots"))
    placed = entries.join(F.broadcast(pools), "family", "left").selectExpr(
        "id", "text", "family", """inline(if(slots IS NULL, array(struct(0 AS pool, true AS home, 1 AS of)),
            array(struct(band AS pool, true AS home, slots[band] AS of), struct(band - 1 AS pool, false AS home, slots[band - 1] AS of))))""")
    placed = placed.withColumn("slot", F.expr("cast(pmod(xxhash64(id), of) AS int)")).withColumn("other", F.expr("explode(sequence(0, of - 1))"))

    def compare(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hashes, sets, about = WordHashes(), [], []
        for part in parts:
            sets += [shingle_set(unpacked(t), size, hashes) for t in part["text"]]
            about.append(part[["id", "home", "slot"]])
        ids, home, slot = (pd.concat(about)[c].to_numpy() for c in ("id", "home", "slot"))
        yield pd.DataFrame(links_among(ids, sets, home, slot, percent), columns=["a", "b"], dtype="int64")

    return placed.select("id", "text", "home", "slot", "family", "pool", F.least("slot", "other").alias("low"), F.greatest("slot", "other").alias("high")).groupBy(
        "family", "pool", "low", "high").applyInPandas(compare, "a long, b long")


def shingle_join(docs: DataFrame, *, shingle_words: int = 5, percent: int = 75,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per id (a whole number): ``n_shingles`` and ``component_id``, the smallest id reachable by links.

    Two documents link when their shingle sets' intersection is at least ``percent`` per cent of the union.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).where("id IS NOT NULL")
    length = texts.agg(F.sum(F.length("text"))).first()[0] or 0
    ranges = max(4 * docs.rdd.getNumPartitions(), -(-length // RANGE_CHARS))
    sizes = saved(rare_shingles(texts, shingle_words, ranges), "shingle-sizes")
    may_link = (F.col("n") > 0) & (F.col("several") | (100 * F.col("alone") <= (100 - percent) * F.col("n")))
    likely = sizes.where(may_link)
    # Documents with equal sets are one entry, known by its smallest id.
    entries = likely.groupBy("same", "n").agg(F.min("id").alias("low"))
    copies = likely.join(entries, ["same", "n"]).select(F.col("id").alias("a"), F.col("low").alias("b"))
    own = saved(texts.select("id", packed("text").alias("text")).join(entries.select(F.col("low").alias("id")), "id"), "shingle-entries")
    # A set's partners are among those that are left, so its shingles that none of these has count as lone ones.
    left = rare_shingles(own, shingle_words, ranges, halves=2).where(may_link).select("id")

    def describe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hashes, bands = WordHashes(), SizeBands(percent)
        for whole in batches:
            for batch in slices(whole, "text", BATCH_PACKED, BATCH_ROWS):
                sets = [shingle_set(unpacked(t), shingle_words, hashes) for t in batch["text"]]
                held = [len(s) > 0 for s in sets]
                sets = [s for s in sets if len(s)]
                yield batch[held].assign(n=[len(s) for s in sets], band=[bands.of(len(s)) for s in sets], least=[least_shingles(s) for s in sets])

    own = saved(own.join(left, "id").mapInPandas(describe, "id long, text binary, n long, band int, least array<long>"), "shingle-entries")
    least = own.select("id", F.explode("least").alias("least"))
    alike = least.join(least.groupBy("least").agg(F.min("id").alias("low")), "least").select(F.col("id").alias("a"), F.col("low").alias("b"))
    begun = components(alike).withColumnRenamed("node", "id")
    listed = own.join(begun, "id", "left").select("text", F.coalesce("component", "id").alias("family"))
    met = meetings(listed, shingle_words, percent, ranges)
    families = components(met.union(begun.select("id", "component"))).select(F.col("node").alias("id"), F.col("component").alias("family"))
    # A set without a family has met no other.
    links = links_in_families(own.drop("least").join(families, "id"), shingle_words, percent)
    groups = components(links.union(copies))
    return sizes.join(groups.withColumnRenamed("node", "id"), "id", "left").select(
        F.col("id").alias(id_col), F.col("n").alias("n_shingles"), F.coalesce("component", "id").alias("component_id"))
