"""Dense row numbers in a global order, without a single-task window.

A window with no partition would pull every row into one task. Instead the
rows are range-partitioned and sorted, checkpointed once so every later read
sees the same partitions, numbered within each partition, and shifted by the
row count of all earlier partitions. The offset table has one row per
partition, so broadcasting it is bounded by the partition count.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_ROW_BITS = 33  # monotonically_increasing_id keeps the row index in its lower 33 bits


def number_rows(df: DataFrame, order: Sequence[Column | str], name: str = "position",
                checkpoint: bool | None = None) -> DataFrame:
    """Add ``name`` = 1, 2, ... in ``order`` (which should be unique) across the whole frame.

    ``checkpoint`` defaults to whether the session has a checkpoint folder.
    Without one, both uses of the sorted rows read the same reused shuffle,
    which keeps partition contents identical as long as it is not recomputed.
    """
    if checkpoint is None:
        checkpoint = bool(df.sparkSession.sparkContext.getCheckpointDir())
    ordered = df.orderBy(*order)
    tagged = (ordered.withColumn("_pid", F.spark_partition_id())
                     .withColumn("_idx", F.monotonically_increasing_id()
                                 - F.shiftleft(F.spark_partition_id().cast("long"), _ROW_BITS)))
    if checkpoint:
        tagged = tagged.checkpoint(eager=True)
    counts = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_pid",
        (F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1))).alias("_off"))
    return (tagged.join(F.broadcast(offsets), "_pid")
                  .withColumn(name, (F.coalesce(F.col("_off"), F.lit(0)) + F.col("_idx") + 1).cast("bigint"))
                  .drop("_pid", "_idx", "_off"))
