"""Staged tables and inputs shared by the text operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fianchetto.session import new_run_dir


def staged(frame: DataFrame, name: str) -> DataFrame:
    """Write ``frame`` to the cluster's shared folder and read it back.

    This cuts the lineage: work done before survives the loss of an executor,
    and later steps that use the table several times do not repeat it.
    """
    spark = frame.sparkSession
    path = new_run_dir(spark, name)
    frame.write.parquet(path)
    return spark.read.schema(frame.schema).parquet(path)


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def low_hashes(name: str, total: Column, rows: int) -> Column:
    """Whether a hash is among the lowest of ``total``, such that more than
    ``rows`` of them are, but few more: what is left to sort stays small."""
    share = F.least(F.lit(1.0), (2.0 * rows + 40) / F.greatest(total, F.lit(1)))
    return F.col(name).cast("double") <= share * 2.0 ** 64 - 2.0 ** 63


def distinct_texts(docs: DataFrame, rows: int, each: str | None = None) -> DataFrame:
    """At most ``rows`` different texts of ``docs`` (``text string``), or so
    many for each value of the column ``each``: those that hash lowest. Copies
    count once. Only hashes are compared and moved, not the texts."""
    by = [each] if each else []
    docs = docs.select(*by, "text", F.xxhash64("text").alias("hash"))
    hashes = staged(docs.select(*by, "hash").distinct(), "text-hashes")
    if each:
        place = F.row_number().over(Window.partitionBy(each).orderBy("hash"))
        totals = hashes.groupBy(each).agg(F.count("*").alias("total"))
        lowest = (hashes.join(totals, each).where(low_hashes("hash", F.col("total"), rows))
                  .select(*by, "hash", place.alias("place")).where(F.col("place") <= rows).drop("place"))
    else:
        lowest = hashes.where(low_hashes("hash", F.lit(hashes.count()), rows)).orderBy("hash").limit(rows)
    return docs.join(F.broadcast(lowest), [*by, "hash"]).groupBy(*by, "hash").agg(F.min("text").alias("text")).orderBy("hash", *by).drop("hash")
