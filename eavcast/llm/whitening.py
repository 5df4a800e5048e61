"""Whitening of embedding vectors: decorrelated components of unit variance, from exact integer sums.

Entries are rounded down to integers, so sums over any number of rows and in
any order are exact.  Each task packs the bits of its rows, shifted to start at
zero, into planes: one bit of one dimension over all rows of a batch.  The
number of common bits of two planes, weighted by their places, gives the cross
products; a constant dimension adds the row count and the plain sums.  The
covariance is centred in integers before it becomes floating point.  Only this
matrix, whose size depends on the dimensions alone, reaches the driver.

Results on odd input: rows whose vector is null, or holds null or non-finite
entries, or has another length than most vectors, have no result.  Rounded
entries beyond 2^61 count as 2^61.  Repeated rows count each time and get their
results each.  Directions in which the vectors don't vary have no component, so
a single vector has none; an empty table gives an empty result.  The input's
other columns are never read.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Sums leave the tasks in digits of this many bits, so adding up billions of them can't overflow a long.
DIGIT_BITS = 32

# Eigenvalues below this share of the largest are rounding errors of constant directions.
VARYING = 1e-10


def cross_products(rows: np.ndarray) -> np.ndarray:
    """The exact sums of products of every two columns of an integer array, as Python integers."""
    low = rows.min(axis=0)
    shifted = rows.astype(np.uint64) - low.astype(np.uint64)
    n, dimensions = rows.shape
    padded = np.zeros((-(-n // 64) * 64, dimensions), np.uint64)
    padded[:n] = shifted
    bits = int(shifted.max()).bit_length()
    # Plane k of dimension d: bit k of all rows' entries, 64 rows to a word.
    planes = np.stack([np.packbits((padded >> np.uint64(k) & np.uint64(1)).astype(bool).T, axis=1) for k in range(bits)]
                      or [np.zeros((dimensions, padded.shape[0] // 8), np.uint8)], axis=1)
    places = planes.shape[1]
    planes = np.ascontiguousarray(planes.reshape(dimensions * places, -1)).view(np.uint64)
    # Totals that may exceed 63 bits are added up as Python integers.
    kind = np.int64 if 2 * bits + n.bit_length() < 63 else object
    weights = np.array([1 << k for k in range(places)] * dimensions, dtype=kind)
    firsts = np.arange(0, dimensions * places, places)
    products = np.zeros((dimensions, dimensions), object)
    for d in range(dimensions):
        for k in range(places):
            plane = planes[d * places + k]
            if plane.any():
                common = np.bitwise_count(planes[d * places:] & plane).sum(axis=1, dtype=np.int64)
                own = np.add.reduceat(common.astype(kind) * weights[d * places:], firsts[:dimensions - d]) * weights[k]
                products[d, d:] += own.astype(object)
    products += np.triu(products, 1).T
    # Undo the shift: x = y + low.
    low = low.astype(object)
    sums = np.array([int(s) for s in shifted.astype(object).sum(axis=0)] if bits > 40 else shifted.sum(axis=0).tolist(), object)
    return products + np.outer(low, sums) + np.outer(sums, low) + n * np.outer(low, low)


def rounded(vectors: pd.Series, scale: int, offset: int) -> np.ndarray:
    """The vectors' entries as integers, ``floor(scale * entry) + offset``."""
    entries = np.stack(vectors.to_numpy()).astype(np.float64)
    return np.clip(np.floor(scale * entries), -2.0**61, 2.0**61).astype(np.int64) + offset


def usable(vector: str, dimensions: int) -> Column:
    """Whether a vector has this many entries, all of them finite."""
    finite = F.forall(vector, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    return F.coalesce((F.size(vector) == dimensions) & finite, F.lit(False))


def scatter(vectors: DataFrame, vector_col: str, dimensions: int, scale: int, offset: int) -> np.ndarray:
    """Sums of products over all rows; row and column 0 belong to a constant 1, so they hold the count and the sums."""
    size = dimensions + 1

    def add_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((size, size), object)
        for batch in batches:
            if len(batch):
                rows = np.ones((len(batch), size), np.int64)
                rows[:, 1:] = rounded(batch[vector_col], scale, offset)
                total += cross_products(rows)
        out = []
        for i, j in zip(*np.triu_indices(size)):
            value, digit = abs(total[i, j]), 0
            while value:
                part = value & ((1 << DIGIT_BITS) - 1)
                out.append((i, j, digit, part if total[i, j] > 0 else -part))
                value, digit = value >> DIGIT_BITS, digit + 1
        yield pd.DataFrame(out, columns=["i", "j", "digit", "part"])

    parts = vectors.select(vector_col).mapInPandas(add_up, "i int, j int, digit int, part long")
    total = np.zeros((size, size), object)
    for i, j, digit, part in parts.groupBy("i", "j", "digit").agg(F.sum("part")).collect():
        total[i, j] += part << (DIGIT_BITS * digit)
    return total + np.triu(total, 1).T


def principal_axes(total: np.ndarray, components: int) -> tuple[np.ndarray, np.ndarray, float]:
    """Axes scaled to unit variance (one column each), their shares of the variance, and the largest error of their covariance."""
    n, sums = total[0, 0], total[0, 1:]
    centred = n * total[1:, 1:] - np.outer(sums, sums)
    covariance = (centred / (n * n)).astype(np.float64)  # integers divided once, each correctly rounded
    values, axes = np.linalg.eigh(covariance)
    order = np.argsort(-values, kind="stable")[:components]
    order = order[values[order] > VARYING * max(values.max(), 0.0)]
    scaled = axes[:, order] / np.sqrt(values[order])
    error = np.abs(scaled.T @ covariance @ scaled - np.eye(len(order))).max(initial=0.0)
    return scaled, values[order] / np.trace(covariance) if len(order) else values[order], float(error)


def whiten(vectors: DataFrame, *, components: int = 8, scale: int = 1024, offset: int = 0,
           id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """One row per vector and component: its whitened value, and how the fit was.

    Columns: the id; ``component``, from 1 by falling variance; ``n``, vectors
    in the fit; ``deviation``, the exact sum of squares of ``n * x - sum`` over
    the rounded entries ``x`` (null beyond 38 digits); ``whitened``;
    ``explained``, the component's share of the variance; ``identity_error``,
    by how much the components' covariance misses the identity.  All vectors
    take part in the fit.
    """
    kind = vectors.schema[id_col].dataType.simpleString()
    schema = (f"`{id_col}` {kind}, component int, n long, deviation string, whitened double, explained double, "
              "identity_error double")
    most = (vectors.where(F.size(vector_col) > 0).groupBy(F.size(vector_col).alias("entries")).count()
            .orderBy(F.desc("count"), F.desc("entries")).first())
    dimensions = most.entries if most else 1
    fitted = vectors.select(id_col, vector_col).where(usable(vector_col, dimensions))
    total = scatter(fitted, vector_col, dimensions, scale, offset)
    if total[0, 0] == 0:
        return _with_exact_deviation(vectors.sparkSession.createDataFrame([], schema))
    n, sums = total[0, 0], total[0, 1:]
    axes, explained, error = principal_axes(total, components)
    # The mean's whole and fractional parts are taken off one after the other, so large entries lose nothing.
    whole = np.array([s // n for s in sums], np.int64)
    rest = np.array([s % n for s in sums], object)
    fraction = (rest / n).astype(np.float64)

    def project(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if not len(batch) or not len(explained):
                continue
            offsets = rounded(batch[vector_col], scale, offset) - whole
            reach = n * (int(np.abs(offsets).max()) + 1)
            exact = object if dimensions * reach * reach >= 2**63 else np.int64
            squares = ((offsets.astype(exact) * n - rest.astype(exact)) ** 2).sum(axis=1)
            values = (offsets - fraction) @ axes
            k = len(explained)
            yield pd.DataFrame({
                id_col: batch[id_col].repeat(k).array, "component": np.tile(np.arange(1, k + 1), len(batch)), "n": n,
                "deviation": np.repeat([str(s) for s in squares], k), "whitened": values.ravel(),
                "explained": np.tile(explained, len(batch)), "identity_error": error})

    return _with_exact_deviation(fitted.mapInPandas(project, schema))


def _with_exact_deviation(rows: DataFrame) -> DataFrame:
    return rows.withColumn("deviation", F.col("deviation").try_cast("decimal(38,0)"))
