"""Guarded broadcasts and bounded driver reads.

A side is broadcast only after its row count is checked against a limit;
beyond the limit the join is left to Spark's shuffle join.  Driver reads
(``bounded_collect``) refuse anything larger than their limit, so nothing
that grows with the data ever reaches the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Catalog-sized frames (a form catalog has hundreds to a few thousand inputs).
CATALOG_ROW_LIMIT = 200_000


class TooLargeError(RuntimeError):
    """A frame expected to be catalog-sized is not."""


# Row counts of the local relations made by ``local_if_small``.  RDD ids start again with each application.
_LOCAL_ROWS: dict[tuple[str, int], int] = {}

# Plan nodes that can multiply rows; a bound read from the leaves does not hold through them.
_MULTIPLYING = {"Join", "Generate", "Expand"}


def known_row_bound(df: DataFrame) -> int | None:
    """An upper bound on the rows of ``df`` read from its plan, without running a job.

    Holds when every leaf is a local relation of known size and no node can
    multiply rows; otherwise ``None``.
    """
    application = df.sparkSession.sparkContext.applicationId
    plan = df._jdf.queryExecution().optimizedPlan()
    for line in plan.treeString().splitlines():
        token = line.lstrip(" :+-|").split(" ", 1)[0]
        if token in _MULTIPLYING:
            return None
    leaves = plan.collectLeaves()
    total = 0
    for i in range(leaves.size()):
        leaf = leaves.apply(i)
        kind = leaf.getClass().getSimpleName()
        if kind == "LogicalRDD" and (application, int(leaf.rdd().id())) in _LOCAL_ROWS:
            total += _LOCAL_ROWS[application, int(leaf.rdd().id())]
        elif kind == "LocalRelation":
            total += int(leaf.data().size())
        else:
            return None
    return total


def bounded_broadcast(df: DataFrame, max_rows: int = CATALOG_ROW_LIMIT, rows_at_most: int | None = None) -> DataFrame:
    """``broadcast(df)`` when it has at most ``max_rows`` rows, else ``df`` unchanged.

    ``rows_at_most`` is a bound the caller knows by construction (such as one
    row per block of a frame with that many partitions).  Otherwise the bound
    is read from the plan when it can be, or the rows are counted (up to
    ``max_rows + 1``).
    """
    bound = rows_at_most if rows_at_most is not None else known_row_bound(df)
    if bound is None:
        bound = df.limit(max_rows + 1).count()
    return F.broadcast(df) if bound <= max_rows else df


def bounded_collect(df: DataFrame, max_rows: int = CATALOG_ROW_LIMIT) -> list:
    """Collect a frame known to be small; raise if it is larger than ``max_rows``."""
    rows = df.limit(max_rows + 1).collect()
    if len(rows) > max_rows:
        raise TooLargeError(f"expected at most {max_rows} rows, got more")
    return rows


def local_if_small(df: DataFrame, max_rows: int = CATALOG_ROW_LIMIT) -> DataFrame:
    """Catalog-sized frames computed once and held as a local relation.

    A frame of at most ``max_rows`` rows is collected (bounded) and turned
    back into a DataFrame over those rows: later plans reuse it without
    recomputation and Catalyst knows its exact size, so joins against it are
    broadcast.  A larger frame is returned unchanged and joined by shuffle.
    """
    rows = df.limit(max_rows + 1).collect()
    if len(rows) > max_rows:
        return df
    local = df.sparkSession.createDataFrame(rows, df.schema)
    leaves = local._jdf.queryExecution().analyzed().collectLeaves()
    if leaves.size() == 1 and leaves.apply(0).getClass().getSimpleName() == "LogicalRDD":
        _LOCAL_ROWS[df.sparkSession.sparkContext.applicationId, int(leaves.apply(0).rdd().id())] = len(rows)
    return local
