"""Order-dependent computations over the whole answer table, without a single task.

A global running value (for example "the latest entry time among all
earlier answers") or a global line number needs the rows in one total
order.  Instead of an unpartitioned window, which would pull every row into
one task, the rows are range-partitioned into contiguous blocks, frozen with
a reliable checkpoint so the blocks cannot change on recomputation, and
each block is scanned on its own.  Only per-block summaries (one row per
block) are combined, which is bounded by the number of blocks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eavcast.operators.sizing import bounded_broadcast
from eavcast.session import checkpoint_root

BLOCK = "_block"


# Number of blocks of each checkpoint made by ``ordered_blocks``, by application and RDD id.
_BLOCK_COUNTS: dict[tuple[str, int], int] = {}


def block_count(df: DataFrame) -> int | None:
    """Upper bound on the distinct ``_block`` values of a frame derived from ``ordered_blocks``.

    Read from the plan's leaves without running a job: the largest block
    count among the block checkpoints it reads; ``None`` when it reads none.
    """
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    counts = []
    for i in range(leaves.size()):
        leaf = leaves.apply(i)
        if leaf.getClass().getSimpleName() == "LogicalRDD":
            counts.append(_BLOCK_COUNTS.get((df.sparkSession.sparkContext.applicationId, int(leaf.rdd().id()))))
    known = [c for c in counts if c is not None]
    return max(known) if known else None


def ordered_blocks(df: DataFrame, order_cols: list, n_blocks: int | None = None) -> DataFrame:
    """Rows range-partitioned on ``order_cols`` into contiguous blocks, tagged ``_block``.

    The result is checkpointed to the shared checkpoint folder, so the block
    of every row is fixed even if executors are lost and work is recomputed.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    n = n_blocks or int(spark.conf.get("spark.sql.shuffle.partitions"))
    blocked = df.repartitionByRange(n, *order_cols).sortWithinPartitions(*order_cols)
    saved = blocked.withColumn(BLOCK, F.spark_partition_id()).checkpoint(eager=True)
    leaves = saved._jdf.queryExecution().analyzed().collectLeaves()
    if leaves.size() == 1 and leaves.apply(0).getClass().getSimpleName() == "LogicalRDD":
        _BLOCK_COUNTS[df.sparkSession.sparkContext.applicationId, int(leaves.apply(0).rdd().id())] = n
    return saved


def exclusive_running_max(blocked: DataFrame, order_cols: list, value_col: str, out_col: str) -> DataFrame:
    """Add ``out_col``: the largest ``value_col`` among rows strictly earlier in the order.

    Rows must come from ``ordered_blocks`` and be unique in ``order_cols``.
    """
    per_block = blocked.groupBy(BLOCK).agg(F.max(value_col).alias("_block_max"))
    carry = per_block.select(
        BLOCK,
        F.max("_block_max").over(
            Window.orderBy(BLOCK).rowsBetween(Window.unboundedPreceding, -1)
        ).alias("_carry_in"),
    )
    within = Window.partitionBy(BLOCK).orderBy(*order_cols).rowsBetween(Window.unboundedPreceding, -1)
    local = blocked.withColumn("_local_before", F.max(value_col).over(within))
    return local.join(bounded_broadcast(carry, rows_at_most=block_count(blocked)), BLOCK).withColumn(
        out_col, F.greatest("_carry_in", "_local_before")
    ).drop("_carry_in", "_local_before")


def global_row_number(blocked: DataFrame, order_cols: list, out_col: str = "line_no") -> DataFrame:
    """Add ``out_col``: 1, 2, ... over the total order of ``order_cols`` (rows from ``ordered_blocks``)."""
    counts = blocked.groupBy(BLOCK).agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        BLOCK,
        F.coalesce(
            F.sum("_n").over(Window.orderBy(BLOCK).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("_offset"),
    )
    within = Window.partitionBy(BLOCK).orderBy(*order_cols)
    local = blocked.withColumn("_local_no", F.row_number().over(within))
    return local.join(bounded_broadcast(offsets, rows_at_most=block_count(blocked)), BLOCK).withColumn(
        out_col, (F.col("_offset") + F.col("_local_no")).cast("long")
    ).drop("_offset", "_local_no")


def global_running_sum(blocked: DataFrame, order_cols: list, value_col: str, out_col: str) -> DataFrame:
    """Add ``out_col``: the sum of ``value_col`` over all rows up to and including this one in the order.

    Rows come from ``ordered_blocks`` and are unique in ``order_cols``; each
    block sums its own rows and a table of one total per block supplies the
    sum carried in from earlier blocks.
    """
    totals = blocked.groupBy(BLOCK).agg(F.sum(value_col).alias("_total"))
    offsets = totals.select(
        BLOCK,
        F.coalesce(
            F.sum("_total").over(Window.orderBy(BLOCK).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("_carry_in"),
    )
    within = Window.partitionBy(BLOCK).orderBy(*order_cols).rowsBetween(Window.unboundedPreceding, 0)
    local = blocked.withColumn("_local_sum", F.sum(value_col).over(within))
    return local.join(bounded_broadcast(offsets, rows_at_most=block_count(blocked)), BLOCK).withColumn(
        out_col, (F.col("_carry_in") + F.col("_local_sum")).cast("long")
    ).drop("_carry_in", "_local_sum")


def segmented_sequence(blocked: DataFrame, key_cols: list, order_cols: list, value_col: str,
                       number_col: str = "_seq", previous_col: str = "_previous") -> DataFrame:
    """Number rows 1, 2, ... within each key and attach the previous row's value within the key.

    ``blocked`` comes from ``ordered_blocks(df, key_cols + order_cols)`` and
    is unique in those columns.  A key may span many blocks (a hot key is
    spread over many tasks); each block is numbered on its own and a table of
    at most two boundary rows per block supplies each key's start and the
    value carried across block edges.
    """
    order = [*key_cols, *order_cols]
    key = F.struct(*key_cols)
    in_block = Window.partitionBy(BLOCK).orderBy(*order)
    local = (
        blocked.withColumn("_key", key)
        .withColumn("_local_no", F.row_number().over(in_block))
        .withColumn("_lag_key", F.lag("_key").over(in_block))
        .withColumn("_lag_val", F.lag(value_col).over(in_block))
        .withColumn("_block_n", F.count(F.lit(1)).over(Window.partitionBy(BLOCK)))
        .withColumn("_local_first", F.min("_local_no").over(Window.partitionBy(BLOCK, *key_cols)))
    )
    counts = local.groupBy(BLOCK).agg(F.max("_block_n").alias("_n"))
    offsets = counts.select(BLOCK, F.coalesce(F.sum("_n").over(
        Window.orderBy(BLOCK).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_offset"))
    n_blocks = block_count(blocked)
    offsets = bounded_broadcast(offsets, rows_at_most=n_blocks)
    edge_keys = None if n_blocks is None else 2 * n_blocks
    local = local.join(offsets, BLOCK)
    edges = local.where((F.col("_local_no") == 1) | (F.col("_local_no") == F.col("_block_n")))
    starts = edges.groupBy("_key").agg(F.min(F.col("_offset") + F.col("_local_first")).alias("_key_start"))
    lasts = edges.where(F.col("_local_no") == F.col("_block_n")).select(
        BLOCK, F.col("_key").alias("_last_key"), F.col(value_col).alias("_last_val"))
    carry = lasts.select(
        BLOCK,
        F.lag("_last_key").over(Window.orderBy(BLOCK)).alias("_carry_key"),
        F.lag("_last_val").over(Window.orderBy(BLOCK)).alias("_carry_val"),
    )
    # Keys are counted at block edges only: at most two per block.
    out = local.join(bounded_broadcast(starts, rows_at_most=edge_keys), "_key", "left").join(
        bounded_broadcast(carry, rows_at_most=n_blocks), BLOCK, "left")
    start = F.coalesce("_key_start", F.col("_offset") + F.col("_local_first"))
    first_in_block = F.col("_local_no") == 1
    prev = F.when(
        first_in_block, F.when(F.col("_carry_key") == F.col("_key"), F.col("_carry_val"))
    ).otherwise(F.when(F.col("_lag_key") == F.col("_key"), F.col("_lag_val")))
    return out.withColumn(number_col, (F.col("_offset") + F.col("_local_no") - start + 1).cast("int")) \
        .withColumn(previous_col, prev) \
        .drop("_key", "_local_no", "_lag_key", "_lag_val", "_block_n", "_local_first", "_offset",
              "_key_start", "_carry_key", "_carry_val")
