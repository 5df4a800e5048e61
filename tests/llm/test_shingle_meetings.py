"""Near-duplicate sets meet however many keys a task compares at once, and are linked without writing out all pairs."""

from __future__ import annotations

import random

import numpy as np

from eavcast.llm import shingle_join
from eavcast.llm.shingle_join import WordHashes, links_among, meetings, shingle_set
from eavcast.llm.tables import packed


def variants(count: int, changed: int, texts: int = 1) -> list[str]:
    """Made-up texts: variants of a few texts, each with some words changed."""
    rng, out = random.Random(5), []
    for k in range(count):
        words = [f"w{k % texts}x{i}" for i in range(60)]
        for at in rng.sample(range(60), changed):
            words[at] = f"new{k}x{at}"
        out.append(" ".join(words))
    return out


def test_parts_of_a_listing_give_the_same_pairs(spark):
    rows = list(enumerate(variants(60, 1, texts=4)))
    entries = spark.createDataFrame(rows, "family long, text string").select("family", packed("text").alias("text"))
    whole, parts = (set(map(tuple, meetings(entries, 5, 75, 3, n).collect())) for n in (10**6, 50))
    assert whole == parts
    assert all(a > b and a % 4 == b % 4 for a, b in whole)
    assert {a for a, b in whole if b == a % 4} == set(range(4, 60))


def test_links_only_connect_sets():
    sets = [shingle_set(t, 5, WordHashes()) for t in variants(80, 1) + variants(80, 6)]
    home, slot = np.ones(160, bool), np.zeros(160, int)
    links = list(links_among(np.arange(160), sets, home, slot, 75))
    similar = {(i, j) for i in range(160) for j in range(160)
               if i != j and 100 * len(np.intersect1d(sets[i], sets[j])) >= 75 * len(np.union1d(sets[i], sets[j]))}
    assert set(links) <= similar and len(similar) > 1000
    assert len(links) == 79


def test_blocks_of_a_family_give_the_same_groups(spark, monkeypatch):
    texts = [" ".join(t.split()[:60 - k % 30]) for k, t in enumerate(variants(90, 1) + variants(30, 5))]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    whole = sorted(map(tuple, shingle_join.shingle_join(docs).collect()))
    monkeypatch.setattr(shingle_join, "BLOCK_SETS", 7)
    assert sorted(map(tuple, shingle_join.shingle_join(docs).collect())) == whole
    assert 1 < len({component for _, _, component in whole}) < 120
