"""Serving selections for requests as they arrive in the request log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fianchetto.operators import requests as rq
from fianchetto.sources import schemas
from fianchetto.streaming.common import landed_stream, run_available


def stream_request_selection(spark: SparkSession, landing: str, puzzles: DataFrame, out: str,
                             checkpoint: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Answer each micro-batch of requests against ``puzzles`` (read whole,
    unchanged during the run) and write its selections and statuses.  The
    catalogue side of the sampler is prepared once, before the stream
    starts, and shared by every batch.

    Output is partitioned by batch id and each batch overwrites only its own
    partition, so a batch replayed after a stop replaces its earlier copy
    and every request is emitted once.  Returns all selections written.
    """

    prepared = rq.PreparedCatalogue(puzzles)

    def answer(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            if batch.isEmpty():
                return
            found = rq.request_selection(batch, puzzles, prepared, by_request=True).persist()
            normalized = rq.normalize_requests(batch, puzzles, prepared.bounds)
            selection = rq.each_pick(found).withColumn("batch_id", F.lit(batch_id))
            status = rq.request_status(normalized, rq.found_in(found)).withColumn("batch_id", F.lit(batch_id))
            for name, df in (("selections", selection), ("statuses", status)):
                df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic") \
                    .partitionBy("batch_id").parquet(f"{out}/{name}")
            found.unpersist()
        finally:
            batch.unpersist()

    stream = landed_stream(spark, landing, schemas.REQUESTS, max_files_per_trigger)
    run_available(stream.writeStream.foreachBatch(answer), checkpoint)
    return spark.read.schema(schemas.SELECTION).parquet(f"{out}/selections").select(*schemas.SELECTION.fieldNames())
