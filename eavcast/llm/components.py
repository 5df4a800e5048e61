"""Connected components of a graph given as links, by alternating star contractions.

First each task turns the links it holds into stars, so that few rounds remain:
every stage of a round takes memory on the driver, however small the graph.
Each round links every node's larger neighbours to its smallest one, then its
smaller neighbours likewise, until only stars remain.  The number of rounds
grows with the logarithm of the graph's size.  Rounds are checkpointed in the
cluster's shared folder, so a lost executor repeats one round at most.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eavcast.session import checkpoint_root

# Nodes whose links a task holds before it passes their stars on.
NODES_AT_ONCE = 200_000


def stars(batches: Iterator[pd.DataFrame], nodes_at_once: int = NODES_AT_ONCE) -> Iterator[pd.DataFrame]:
    """Links (``a``, ``b``) from each node to the smallest that the given links connect it with."""
    above: dict[int, int] = {}

    def top(node: int) -> int:
        while (up := above.setdefault(node, node)) != node:
            above[node] = node = above[up]
        return node

    def told() -> pd.DataFrame:
        return pd.DataFrame([(n, top(n)) for n in list(above) if above[n] != n], columns=["a", "b"], dtype="int64")

    for batch in batches:
        for a, b in zip(batch["a"].tolist(), batch["b"].tolist()):
            a, b = top(a), top(b)
            above[max(a, b)] = min(a, b)
        if len(above) >= nodes_at_once:
            yield told()
            above.clear()
    yield told()


def _towards_smallest(pairs: DataFrame) -> DataFrame:
    """For each node ``a`` with its neighbours ``b``: the smallest of them all."""
    return pairs.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))


def _state(edges: DataFrame) -> tuple:
    return edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()


def components(links: DataFrame) -> DataFrame:
    """(``node``, ``component``) for every node of ``links`` (``a``, ``b``); the component is its smallest node.

    Links of a node with itself are ignored; repeated links count once.
    """
    checkpoint_root(links.sparkSession)
    edges = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    edges = edges.mapInPandas(stars, "a long, b long").distinct().checkpoint()
    state = _state(edges)
    while True:
        both = edges.union(edges.select("b", "a"))
        large = both.join(_towards_smallest(both), "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        lowest = _towards_smallest(large)
        small = (large.join(lowest, "a").where("b > low").select(F.col("b").alias("a"), F.col("low").alias("b"))
                 .union(lowest.select("a", "low")).distinct())
        edges = small.checkpoint()
        # The links of a finished graph no longer change.
        now = _state(edges)
        if now == state:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
        state = now
