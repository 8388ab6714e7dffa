"""Ordered state as distributed prefix scans.

Streaming jobs see rows in log order and keep state such as "the greatest
event time so far" or "the latest day seen for this device".  The batch form
of that state is a prefix scan.  Here it is computed in blocks of the order
column: each block is summarised by one partial aggregate, block summaries
are prefixed over a few rows per key, and rows add the running part inside
their block.  No key's whole history, and never the whole log, is sorted in
one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

MAX_BLOCKS = 100_000


def block_size(df: DataFrame, order_col: str, minimum: int) -> int:
    """Block width so the order column's span makes at most ``MAX_BLOCKS``
    blocks (one cheap aggregate), and at least ``minimum``."""
    lo, hi = df.agg(F.min(order_col), F.max(order_col)).first()
    if lo is None:
        return minimum
    return max(minimum, -(-(int(hi) - int(lo) + 1) // MAX_BLOCKS))


def prior_max(df: DataFrame, value_col: str, order_col: str = "seq", keys=(), block: int = 100_000,
              out_col: str = "prior_max", adaptive: bool = False) -> DataFrame:
    """Add the greatest ``value_col`` over rows of the same keys with a smaller
    ``order_col`` (null for the first row of a key).

    Rows are cut into blocks of ``block`` consecutive order values; with
    ``adaptive`` (for whole tables) wider when the span would make too many
    blocks.  Ties in ``order_col``
    count as earlier only when strictly smaller.
    """
    keys = list(keys)
    if adaptive:
        block = block_size(df, order_col, block)
    rows = df.withColumn("_blk", F.floor(F.col(order_col) / block))
    per_block = rows.groupBy(*keys, "_blk").agg(F.max(value_col).alias("_bmax"))
    earlier_blocks = Window.partitionBy(*keys).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    prefix = per_block.select(*keys, "_blk", F.max("_bmax").over(earlier_blocks).alias("_before"))
    earlier_rows = Window.partitionBy(*keys, "_blk").orderBy(order_col).rangeBetween(Window.unboundedPreceding, -1)
    inside = rows.withColumn("_inside", F.max(value_col).over(earlier_rows))
    prefix = prefix.select(*[F.col(k).alias(f"_p_{k}") for k in keys], F.col("_blk").alias("_p_blk"), "_before")
    cond = inside["_blk"] == prefix["_p_blk"]
    for k in keys:
        cond = cond & inside[k].eqNullSafe(prefix[f"_p_{k}"])
    joined = inside.join(prefix, cond)
    return joined.withColumn(out_col, F.greatest("_before", "_inside")).drop(
        "_blk", "_before", "_inside", "_p_blk", *[f"_p_{k}" for k in keys])


def rank_by(df: DataFrame, order_col: str = "seq", block: int = 100_000, out_col: str = "rank",
            adaptive: bool = True) -> DataFrame:
    """Add the 1-based position of each row in ``order_col`` order (distinct values).

    Block counts are prefixed over one row per block; rows add their
    position inside the block.
    """
    if adaptive:
        block = block_size(df, order_col, block)
    rows = df.withColumn("_blk", F.floor(F.col(order_col) / block))
    per_block = rows.groupBy("_blk").agg(F.count(F.lit(1)).alias("_n"))
    earlier_blocks = Window.orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    prefix = per_block.select("_blk", F.coalesce(F.sum("_n").over(earlier_blocks), F.lit(0)).alias("_before"))
    inside = rows.withColumn("_pos", F.row_number().over(Window.partitionBy("_blk").orderBy(order_col)))
    return inside.join(prefix, "_blk").withColumn(out_col, (F.col("_before") + F.col("_pos")).cast("bigint")).drop(
        "_blk", "_before", "_pos")


def in_order(df: DataFrame, key: str, order_col: str = "seq") -> DataFrame:
    """Rows dealt over the cluster by ``key``, those of each key in order, for a step that takes long for each row.

    The number of partitions is given, as adaptive execution goes by size and would leave small rows to a few tasks.
    """
    partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(partitions, key).sortWithinPartitions(key, order_col)
