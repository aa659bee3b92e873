"""Distributed dense numbering of a sorted set of distinct values.

A window with ``ORDER BY`` and no ``PARTITION BY`` moves every row into one
task.  Instead the values are range-partitioned and sorted within each
partition; each row's number is its position in its partition plus the number
of rows in all earlier partitions.  Only the per-partition counts (one row per
partition) are combined on a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strewn.session import checkpoint_root

_POSITION_MASK = (1 << 33) - 1


def global_rank(df: DataFrame, order_col: str, name: str, num_partitions: int | None = None) -> DataFrame:
    """Number the rows of ``df`` from 1 in ascending ``order_col`` order.

    The values of ``order_col`` should be distinct (ties are numbered in an
    arbitrary but consistent order).  ``num_partitions`` fixes the number of
    ranges; by default it is left to the session and adaptive execution.
    The sorted partitions are checkpointed to the shared checkpoint folder so
    that the partition layout used for the counts and for the positions is
    the same one, even if a task is rerun.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    key = F.col(order_col).asc()
    # Without a fixed count, adaptive execution may merge adjacent small
    # range partitions, which keeps them in order.
    ranged = df.repartitionByRange(num_partitions, key) if num_partitions else df.repartitionByRange(key)
    ranged = ranged.sortWithinPartitions(order_col).checkpoint()
    located = ranged.select(
        "*",
        F.spark_partition_id().alias("_part"),
        (F.monotonically_increasing_id().bitwiseAND(F.lit(_POSITION_MASK)) + 1).alias("_pos"),
    )
    counts = located.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_part",
        (F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))).alias("_before"),
    )
    numbered = located.join(F.broadcast(offsets), "_part")
    return numbered.select(
        *[c for c in df.columns], (F.coalesce(F.col("_before"), F.lit(0)) + F.col("_pos")).cast("int").alias(name)
    )
