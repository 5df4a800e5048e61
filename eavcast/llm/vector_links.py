"""Near-duplicate vectors through a pivot-permutation index.

A sample of the vectors serves as reference points (pivots).  Each vector is
described by its nearest pivots in order and listed under the first few.  Two
vectors in one list that share enough of their pivots are compared exactly.
Equal vectors are one entry of the index with a number of copies, and long
lists are cut into blocks that are compared pair by pair of blocks in different
tasks, so neither copies nor dense regions meet in one task.

The number of pivots grows with the square root of the number of vectors, so
lists stay short as the table grows.

Results on odd input: vectors that are null, zero, or hold null or non-finite
components, and vectors without a label, link with nothing and are their own
component; repeated rows count as copies of each other; an empty table gives an
empty result.  The input's other columns are never read.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eavcast.llm.components import components
from eavcast.session import checkpoint_root

# Rows of one side that are compared at once.
ROWS_AT_ONCE = 1024


def _compare(own: pd.DataFrame, threshold: float, lists: int, min_shared: int) -> pd.DataFrame:
    """Links within one block, or between two: per entry the copies it links with, and one entry of its group."""
    bucket, first, second = own[["bucket", "first", "second"]].iloc[0]
    pivots = np.stack(own["pivots"].to_numpy())
    vectors = np.stack(own["vector"].to_numpy()).astype(np.float64)
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    ids, copies, block = (own[c].to_numpy() for c in ("id", "copies", "block"))
    places = np.unique(pivots, return_inverse=True)[1].reshape(pivots.shape)
    listed = np.zeros((len(own), places.max() + 1), np.float32)
    np.put_along_axis(listed, places, 1, axis=1)
    found = []
    for at in range(0, len(own), ROWS_AT_ONCE):
        shared = listed[at:at + ROWS_AT_ONCE] @ listed.T >= min_shared
        a, b = np.nonzero(shared)
        a += at
        wanted = (a < b) if first == second else (block[a] == first) & (block[b] == second)
        a, b = a[wanted], b[wanted]
        near = np.concatenate([np.einsum("ij,ij->i", vectors[x], vectors[y]) for x, y in
                               zip(np.array_split(a, len(a) // 100_000 + 1), np.array_split(b, len(a) // 100_000 + 1))]) >= threshold
        a, b = a[near], b[near]
        # A pair that meets in several lists counts in that of its smallest pivot only.
        x, y = pivots[a, :lists], pivots[b, :lists]
        common = np.where((x[:, :, None] == y[:, None, :]).any(2), x, np.iinfo(x.dtype).max).min(1, initial=np.iinfo(x.dtype).max)
        found.append(np.stack([a, b])[:, common == bucket])
    a, b = np.concatenate(found, axis=1)
    links = np.bincount(a, copies[b], len(own)) + np.bincount(b, copies[a], len(own))
    group, before = ids.copy(), None
    while before is None or (group != before).any():
        before = group.copy()
        np.minimum.at(group, a, before[b])
        np.minimum.at(group, b, before[a])
    linked = links > 0
    return pd.DataFrame({"id": ids[linked], "links": links[linked].astype(np.int64), "peer": group[linked]})


def vector_links(vectors: DataFrame, *, threshold: float = 0.93, lists: int = 4, pivots_per_vector: int = 8,
                 min_shared: int = 2, pivots_by_root: float = 1.0, block_rows: int = 2048,
                 id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label") -> DataFrame:
    """One row per input row: the id, ``n_links`` (other vectors linked directly) and ``component_id`` (smallest id reachable).

    Vectors link when their labels are equal and their cosine is ``threshold`` or more.  ``pivots_by_root`` times
    the square root of the number of rows is the number of pivots.
    """
    checkpoint_root(vectors.sparkSession)
    v = F.col("vector")
    usable = (F.col("label").isNotNull() & v.isNotNull()
              & ~F.exists(v, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))) & F.exists(v, lambda x: x != 0))
    rows = vectors.select(F.col(id_col).alias("id"), F.col(label_col).alias("label"), F.col(vector_col).alias("vector")).select(
        "id", "label", "vector", F.when(usable, F.struct(F.xxhash64("vector"), F.hash("vector"), F.size("vector"))).alias("same"))
    entries = (rows.where("same IS NOT NULL").groupBy("label", "same")
               .agg(F.min("id").alias("id"), F.count("*").alias("copies"), F.first("vector").alias("vector")).checkpoint())
    n_pivots = max(pivots_per_vector, math.ceil(pivots_by_root * math.sqrt(entries.count())))
    sampled = entries.orderBy(F.xxhash64("id"), "id").select("vector").limit(n_pivots).toPandas()["vector"]
    reference = {}  # pivots by number of components
    for size in {len(x) for x in sampled}:
        own = np.stack([x for x in sampled if len(x) == size]).astype(np.float64)
        reference[size] = own / np.linalg.norm(own, axis=1, keepdims=True)
    pivots = vectors.sparkSession.sparkContext.broadcast(reference)

    @F.pandas_udf("array<int>")
    def nearest(batch: pd.Series) -> pd.Series:
        out = np.empty(len(batch), object)
        sizes = batch.map(len).to_numpy()
        for size in np.unique(sizes):
            at = np.flatnonzero(sizes == size)
            own = pivots.value.get(size, np.zeros((1, size)))
            near = np.stack(batch.iloc[at].to_numpy()).astype(np.float64) @ own.T
            order = np.argsort(-near, axis=1, kind="stable")[:, :pivots_per_vector].astype(np.int32)
            # Fewer pivots than wanted: the rest are places that every vector of this size shares.
            rest = np.tile(-1 - np.arange(pivots_per_vector - order.shape[1], dtype=np.int32), (len(at), 1))
            out[at] = list(np.hstack([order, rest]))
        return pd.Series(out)

    described = entries.withColumn("pivots", nearest("vector")).withColumn("size", F.size("vector"))
    listed = described.withColumn("bucket", F.explode(F.slice("pivots", 1, lists)))
    place = ["label", "size", "bucket"]
    lengths = listed.groupBy(*place).count().where("count > 1").select(*place, F.ceil(F.col("count") / block_rows).cast("int").alias("blocks"))
    blocks = listed.join(lengths, place).withColumn("block", F.expr("cast(pmod(xxhash64(id, bucket), blocks) AS int)"))
    paired = (blocks.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
              .withColumns({"first": F.least("block", "other"), "second": F.greatest("block", "other")}))
    links = paired.groupBy(*place, "first", "second").applyInPandas(
        lambda own: _compare(own, threshold, lists, min_shared), "id long, links long, peer long").checkpoint()
    groups = components(links.select(F.col("id").alias("a"), F.col("peer").alias("b")))
    counts = links.groupBy("id").agg(F.sum("links").alias("links"))
    known = (entries.select("label", "same", "id", "copies").join(counts, "id", "left")
             .join(groups.withColumnRenamed("node", "id"), "id", "left")
             .select("label", "same", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                     F.coalesce("component", "id").alias("component_id")))
    return rows.select("id", "label", "same").join(known, ["label", "same"], "left").select(
        F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component_id", "id").alias("component_id"))
