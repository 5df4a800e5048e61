"""Connected components of made-up graphs."""

from __future__ import annotations

import random

import pandas as pd

from eavcast.llm.components import components, stars


def smallest_reachable(links):
    found = {n: n for link in links for n in link}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(found[a], found[b])
            changed |= found[a] != low or found[b] != low
            found[a] = found[b] = low
    return found


def test_stars_keep_what_is_connected():
    draw = random.Random(3)
    links = [(draw.randrange(300), draw.randrange(300)) for _ in range(250)]
    links = [(max(x), min(x)) for x in links if x[0] != x[1]]
    parts = [pd.DataFrame(links[k:k + 20], columns=["a", "b"]) for k in range(0, len(links), 20)]
    for at_once in (10, 1000):
        got = pd.concat(stars(iter(parts), at_once))
        assert (got["a"] > got["b"]).all()
        assert smallest_reachable(list(got.itertuples(index=False, name=None))) == smallest_reachable(links)


def test_a_chain_is_one_component_after_few_jobs(spark):
    spark.sparkContext.setJobGroup("chain", "components of a chain")
    try:
        got = components(spark.range(1, 1000).selectExpr("id AS a", "id - 1 AS b")).collect()
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert sorted(map(tuple, got)) == [(n, 0) for n in range(1000)]
    jobs = len(spark.sparkContext.statusTracker().getJobIdsForGroup("chain"))
    assert jobs <= 30
