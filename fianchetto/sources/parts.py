"""A table that a stream grows by one part per micro-batch.

Work per batch follows the batch, since earlier parts are never rewritten. A
stop between writing a part and recording the stream's progress makes Spark
run the batch again. The repeated part goes to a folder of its own, and
readers take one finished part per batch, so nothing counts twice.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


class BatchParts:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def write(self, part: DataFrame, batch_id: int) -> None:
        attempt = f"run-{uuid.uuid4().hex}"
        part.write.parquet(f"{self.root}/parts/batch={batch_id}/attempt={attempt}")
        done = self.spark.createDataFrame([(batch_id, attempt)], "batch int, attempt string")
        done.coalesce(1).write.mode("append").parquet(f"{self.root}/finished")

    def read(self) -> DataFrame | None:
        """All parts, with their ``batch``; None before the first one."""
        try:
            finished = self.spark.read.parquet(f"{self.root}/finished")
        except AnalysisException:
            return None
        chosen = finished.groupBy("batch").agg(F.max("attempt").alias("attempt"))
        return self.spark.read.parquet(f"{self.root}/parts").join(chosen, ["batch", "attempt"]).drop("attempt")
