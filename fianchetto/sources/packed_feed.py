"""The landed feed packed into few large files, without replays.

Files land small and often. Each run packs those that are new since the last,
late ones included, as one more part of a versioned store. The records and the
names of their files are published together, so a stop leaves a run either
saved or not begun, and readers never see half of one. A landed file is taken
to be complete and not to change later.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fianchetto.sources.store import VersionedStore

# Records are sorted by seq, so a scan from some seq on skips older row groups.
LAYOUT = {"records": ["seq"]}


def packed_store(spark: SparkSession, root: str) -> VersionedStore:
    """``records`` holds each seq once with all columns of the feed, ``files``
    how many rows
    each packed file had per landing day, and the run that packed it. Parts never
    overlap, so together they are the table."""
    return VersionedStore(spark, root, {"records": lambda rows: rows, "files": lambda rows: rows})


def landing_day() -> Column:
    """The UTC date, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds("landed_at") / 86400).cast("int")).alias("landed_on")


def _without(rows: DataFrame, known: DataFrame, column: str) -> DataFrame:
    known = known.select(F.col(column).alias("known"))
    return rows.join(known, F.col(column).eqNullSafe(F.col("known")), "left_anti")


def pack_new_files(store: VersionedStore, landed: DataFrame) -> bool:
    """Pack the files of the feed ``landed`` that ``store`` lacks; whether there were any."""
    run = (store.latest_version() or 0) + 1
    if run > 1:
        landed = _without(landed, store.read("files").select("source_file").distinct(), "source_file")
        if landed.isEmpty():
            return False
    files = landed.groupBy("source_file", landing_day()).agg(F.count(F.lit(1)).alias("rows")).withColumn("run", F.lit(run))
    # Replays of a packed record may come in a new file.
    records = landed if run == 1 else _without(landed, store.read("records"), "seq")
    tables = {"records": records.dropDuplicates(["seq"]), "files": files}
    if run == 1:
        store.publish(tables, LAYOUT)
    else:
        store.append(tables, LAYOUT)
    return True


def records_of_last_run(store: VersionedStore) -> DataFrame:
    """The records that the last run added. Only its part of the store is read."""
    files = store.read_newest("files").where(F.col("run") == store.latest_version())
    files = files.select(F.col("source_file").alias("file")).distinct()
    return store.read_newest("records").join(files, F.col("source_file").eqNullSafe(F.col("file")), "left_semi")


def landing_days(store: VersionedStore) -> DataFrame:
    """Per landing day its files, rows with replays, and distinct records."""
    files = store.read("files").groupBy("landed_on").agg(
        F.count_distinct("source_file").alias("source_files"), F.sum("rows").alias("rows"))
    records = store.read("records").groupBy(landing_day()).agg(
        F.count(F.lit(1)).alias("records"), F.min("seq").alias("first_seq"), F.max("seq").alias("last_seq"))
    return files.join(records, "landed_on")
