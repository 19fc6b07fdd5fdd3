"""Publishing a job's result as a table under the shared folder."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fianchetto.session import new_run_dir
from fianchetto.sources.store import VersionedStore

log = logging.getLogger("fianchetto")


def publish_table(spark: SparkSession, name: str, df: DataFrame, layout: list[str] | None = None,
                  store_root: str | None = None, rated: bool = False) -> DataFrame:
    """Write ``df`` as table ``name`` of a new published version (range-split
    and sorted by ``layout``), log its row count (and rows with a rating when
    ``rated``), and return the written table."""
    store = VersionedStore(spark, store_root or new_run_dir(spark, name))
    store.publish({name: df}, {name: layout} if layout else None, note=name)
    written = store.read(name)
    if rated:
        counts = written.agg(F.count(F.lit(1)).alias("rows"), F.count("rating").alias("rated")).first()
        log.info("%s: %d rows, %d with a rating", name, counts["rows"], counts["rated"])
    else:
        log.info("%s: %d rows", name, store.last_counts[name])
    return written
