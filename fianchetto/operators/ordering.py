"""Numbering a whole sorted DataFrame without moving it into one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_ROW_BITS = 33  # monotonically_increasing_id keeps the row index in the low 33 bits


def number_sorted(df: DataFrame, order_cols: list[str], name: str = "position") -> DataFrame:
    """Add ``name`` = 1.. in the order of ``order_cols`` over the whole input.

    The input is range-partitioned and sorted, then checkpointed into the
    shared checkpoint folder so that both passes below see the same
    partitions.  Per-partition row counts (one row per partition) give each
    partition's starting offset; every row's number is that offset plus its
    index inside the partition.  No task ever holds more than one partition.
    """
    sorted_df = (df.orderBy(*order_cols)
                 .withColumn("_mid", F.monotonically_increasing_id())
                 .checkpoint(eager=True))
    part = F.shiftright(F.col("_mid"), _ROW_BITS)
    counts = (sorted_df.groupBy(part.alias("_part")).count()
              .withColumn("_start", F.coalesce(
                  F.sum("count").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
                  F.lit(0)))
              .select("_part", "_start"))
    local = F.col("_mid") - F.shiftleft(F.col("_part"), _ROW_BITS)
    return (sorted_df.withColumn("_part", part)
            .join(F.broadcast(counts), "_part")
            .withColumn(name, (F.col("_start") + local + F.lit(1)).cast("bigint"))
            .drop("_mid", "_part", "_start"))
