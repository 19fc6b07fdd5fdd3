"""Reading landed files as a stream and running a stream to completion."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from fianchetto.sources import schemas


def landed_stream(spark: SparkSession, folder: str, schema: StructType = schemas.FEED,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """The files landing in ``folder`` as a stream, read with ``schema``."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def run_available(writer, checkpoint: str) -> None:
    """Process everything landed so far, then stop (``availableNow``)."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    try:
        query.awaitTermination()
    finally:
        if query.isActive:
            query.stop()
    if query.exception() is not None:
        raise query.exception()
