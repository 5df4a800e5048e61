"""Joins in which single keys of one side may hold any share of its rows.

A shuffle join sends all rows of a key to one task.  Here the rows of every key
with more than ``rows_per_task`` are dealt to several tasks, and the other
side's rows of that key are repeated for each of them.  Only keys that need it
are split, so the usual rows are shuffled as ever.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ROWS_PER_TASK = 1_000_000

# Most keys that are split.  With more of them, each of the rest has less than this share of all rows.
SPLIT_KEYS = 10_000


def in_bounded_tasks(rows: DataFrame, key: str, *, rows_per_task: int = ROWS_PER_TASK, counted: DataFrame | None = None) -> DataFrame:
    """``rows`` dealt by ``key`` to as many tasks as their number needs, if the session's shuffle partitions are too few.

    If ``rows`` is costly to compute, ``counted`` may be the stored table they come from.
    """
    tasks = -(-(rows if counted is None else counted).count() // rows_per_task)
    usual = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return rows.repartition(tasks, key) if tasks > usual else rows


def spread_join(many: DataFrame, few: DataFrame, keys: str | list[str], how: str = "inner", *,
                rows_per_task: int = ROWS_PER_TASK, counted: DataFrame | None = None) -> DataFrame:
    """``many.join(few, keys, how)`` without a task for all rows of a frequent key of ``many``.

    ``how``: inner, left, left_semi or left_anti.  Keys are counted first, which
    reads their columns alone and combines them before the shuffle.  If ``many``
    is costly to compute, ``counted`` may be the stored table its rows come from.
    """
    keys = [keys] if isinstance(keys, str) else keys
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"can't split keys for a {how} join")
    counts = (many if counted is None else counted).dropna(subset=keys).groupBy(*keys).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > rows_per_task)
    frequent = counts.orderBy(F.desc("_n"), *keys).limit(SPLIT_KEYS).collect()
    if not frequent:
        return many.join(few, keys, how)
    tasks = F.broadcast(many.sparkSession.createDataFrame(frequent, counts.schema).select(
        *keys, F.ceil(F.col("_n") / rows_per_task).cast("int").alias("_tasks")))
    # A hash of the row, not a random number: a task that runs again must deal as before.
    dealt = many.join(tasks, keys, "left").withColumn(
        "_task", F.coalesce(F.pmod(F.xxhash64(*many.columns), "_tasks"), F.lit(0)).cast("int")).drop("_tasks")
    repeated = few.join(tasks, keys, "left").withColumn(
        "_task", F.explode(F.sequence(F.lit(0), F.coalesce("_tasks", F.lit(1)) - 1))).drop("_tasks")
    return dealt.join(repeated, [*keys, "_task"], how).drop("_task")
