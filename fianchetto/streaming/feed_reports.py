"""Streams over the landed feed: replay removal and the hourly arrivals
report."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fianchetto.operators.feed_audit import late_records
from fianchetto.operators.records import is_valid
from fianchetto.sources.parts import BatchParts
from fianchetto.sources.schemas import FEED
from fianchetto.streaming.common import landed_stream, run_available


def stream_dedup(spark: SparkSession, landing: str, out: str, checkpoint: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Pass each seq through once, however late its copies land.

    The stream keeps the seqs it has seen in its state store (partitioned by
    seq across executors) and appends first copies to a Parquet sink whose
    commit log makes the output exactly-once across restarts.  Returns the
    sink's rows.
    """
    stream = landed_stream(spark, landing, max_files_per_trigger=max_files_per_trigger)
    writer = stream.dropDuplicates(["seq"]).writeStream.format("parquet").option("path", out)
    run_available(writer.outputMode("append"), checkpoint)
    return spark.read.schema(FEED).parquet(out)


def stream_arrivals(spark: SparkSession, landing: str, store_root: str, checkpoint: str,
                    max_files_per_trigger: int | None = None,
                    on_written: Callable[[int], None] | None = None) -> DataFrame:
    """Count the copies landed per (seq, landing hour), batch by batch; the
    hourly report is computed from the returned table.

    ``on_written(batch_id)`` is called after each batch is written, before
    its progress is recorded.
    """
    parts = BatchParts(spark, store_root)

    def merged(rows: DataFrame, copies: Column) -> DataFrame:
        return rows.groupBy("seq", "hour_start").agg(
            F.first("puzzle_id", ignorenulls=True).alias("puzzle_id"),
            F.first("rating", ignorenulls=True).alias("rating"),
            F.min("landed_at").alias("landed_at"),
            copies.alias("copies"))

    def count(batch: DataFrame, batch_id: int) -> None:
        hourly = batch.withColumn("hour_start", F.date_trunc("hour", "landed_at"))
        parts.write(merged(hourly, F.count(F.lit(1))), batch_id)
        if on_written is not None:
            on_written(batch_id)

    stream = landed_stream(spark, landing, max_files_per_trigger=max_files_per_trigger)
    run_available(stream.writeStream.foreachBatch(count), checkpoint)
    written = parts.read()
    if written is None:
        hourly = spark.createDataFrame([], FEED).withColumn("hour_start", F.date_trunc("hour", "landed_at"))
        return merged(hourly, F.count(F.lit(1)))
    return merged(written, F.sum("copies"))


def arrivals_report(landed: DataFrame) -> DataFrame:
    """Per landing hour: rows, distinct records, rejects, replays and late
    records (counted in the hour each late seq first landed)."""
    per_hour = landed.groupBy("hour_start").agg(
        F.sum("copies").cast("bigint").alias("rows"),
        F.count(F.lit(1)).alias("records"),
        F.count(F.when(~is_valid(), 1)).alias("rejects"))
    late = late_records(landed.select("seq", "puzzle_id", "rating", "landed_at"))
    late_hour = late.groupBy(F.date_trunc("hour", "landed_at").alias("hour_start")) \
        .agg(F.count(F.lit(1)).alias("late"))
    return per_hour.join(late_hour, "hour_start", "left").select(
        "hour_start", "rows", "records", "rejects",
        (F.col("rows") - F.col("records")).alias("replays"),
        F.coalesce("late", F.lit(0)).cast("bigint").alias("late"))
