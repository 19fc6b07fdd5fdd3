"""Loading landed feed records into the catalogue, in one batch or batch by
batch, and the quarantine of records that cannot be loaded."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fianchetto.operators import catalog as cat
from fianchetto.operators import history
from fianchetto.operators import records as rec
from fianchetto.operators.feed_audit import catalog_changes as changes_between
from fianchetto.session import new_run_dir
from fianchetto.sources import packed_feed, tables
from fianchetto.sources.schemas import FEED_RECORD_COLUMNS, PUZZLE_COLUMNS
from fianchetto.sources.tables import catalog_store
from fianchetto.sources.store import VersionedStore

LOAD_BATCHES = 4
CATALOG_TABLES = ["puzzles", "theme_links", "opening_links", "rejects"]

# File layout of each published table: range-split and sorted so that rating
# lookups and (tag, rating) lookups skip row groups by their statistics. Ids
# come last so that links of one tag without a rating spread over files.
CATALOG_LAYOUT = {
    "puzzles": ["rating", "puzzle_id"],
    "theme_links": ["theme", "rating", "puzzle_id"],
    "opening_links": ["opening", "rating", "puzzle_id"],
    "rejects": ["seq"],
}


def initial_catalog(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """The stored catalogue as the starting state of a load: puzzles in
    token form without seq, links of unknown origin, no rejects."""
    no_seq = F.lit(None).cast("bigint").alias("seq")
    empty_rejects = rec.feed_rejects(tables.feed(spark, folder).limit(0))
    return {
        "puzzles": cat.to_token_form(tables.stored_puzzles(spark, folder)),
        "theme_links": tables.theme_links(spark, folder).select("puzzle_id", "theme", "rating", no_seq),
        "opening_links": tables.opening_links(spark, folder).select("puzzle_id", "opening", "rating", no_seq),
        "rejects": empty_rejects,
    }


def merge_batch(state: dict[str, DataFrame], batch: DataFrame) -> dict[str, DataFrame]:
    """Apply one batch of raw feed rows to a catalogue state.

    Puzzles keep the highest seq, links the lowest, rejects are keyed by
    seq; so merging the same batch again, or batches in another order, gives
    the same state.
    """
    records = rec.normalize_valid(batch)
    rejects = state["rejects"].unionByName(rec.feed_rejects(batch)).dropDuplicates(["seq"])
    return {
        "puzzles": cat.upsert_puzzles(state["puzzles"].select(*PUZZLE_COLUMNS), records),
        "theme_links": cat.insert_new_links(state["theme_links"], records, "themes", "theme"),
        "opening_links": cat.insert_new_links(state["opening_links"], records, "openings", "opening"),
        "rejects": rejects,
    }


def batch_rows(batch: DataFrame) -> dict[str, DataFrame]:
    """What one batch of raw feed rows brings to each table of the catalogue:
    its newest record per puzzle, first link per puzzle and tag, and rejects."""
    records = rec.normalize_valid(batch)
    return {
        "puzzles": cat.newest_per_puzzle(records),
        "theme_links": cat.first_links(records, "themes", "theme"),
        "opening_links": cat.first_links(records, "openings", "opening"),
        "rejects": rec.feed_rejects(batch),
    }


def add_batch(store: VersionedStore, folder: str, batch: DataFrame, note: str = "") -> int:
    """Add a batch of raw feed rows to a loaded catalogue, all tables or none.
    Only the batch is read and written. An empty store first gets the stored
    catalogue of ``folder``."""
    if store.latest_version() is None:
        store.publish(initial_catalog(store.spark, folder), CATALOG_LAYOUT, note="stored catalogue")
    batch = batch.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return store.append(batch_rows(batch), note=note)
    finally:
        batch.unpersist()


def ingested(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """The catalogue after loading the whole feed, not yet written."""
    return merge_batch(initial_catalog(spark, folder), tables.feed(spark, folder))


def publish_catalog(store: VersionedStore, state: dict[str, DataFrame], note: str = "") -> int:
    return store.publish(state, CATALOG_LAYOUT, note)


def batch_load(spark: SparkSession, folder: str, store_root: str | None = None) -> VersionedStore:
    """Load the whole feed and publish puzzles, both link tables and the
    rejects together as one version.  Returns the store."""
    store = catalog_store(spark, store_root or new_run_dir(spark, "catalog"))
    feed = tables.feed(spark, folder).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        publish_catalog(store, merge_batch(initial_catalog(spark, folder), feed), note="batch load")
    finally:
        feed.unpersist()
    return store


def feed_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Batch load of the feed; the published puzzle table, read back."""
    store = batch_load(spark, folder)
    return store.read("puzzles").select(*PUZZLE_COLUMNS)


def feed_ingest_theme_links(spark: SparkSession, folder: str) -> DataFrame:
    """Theme link table after the batch load."""
    return ingested(spark, folder)["theme_links"].select("puzzle_id", "theme", "rating")


def feed_ingest_opening_links(spark: SparkSession, folder: str) -> DataFrame:
    """Opening link table after the batch load."""
    return ingested(spark, folder)["opening_links"].select("puzzle_id", "opening", "rating")


def feed_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Records that cannot be loaded, with the reason, written to a rejects
    table (the batch load writes the same table beside the catalogue and
    loads every valid record regardless)."""
    from fianchetto.plans.output import publish_table
    return publish_table(spark, "rejects", rec.feed_rejects(tables.feed(spark, folder)), ["seq"])


def feed_normalize(spark: SparkSession, folder: str) -> DataFrame:
    return rec.feed_normalize(tables.feed(spark, folder))


def feed_scan_from_seq(spark: SparkSession, folder: str, start_seq: int = 0, packed_root: str | None = None) -> DataFrame:
    """Distinct landed records from ``start_seq`` on, six fields and seq.

    With ``packed_root`` the scan goes on from where the last one stopped: it
    packs the files that landed since, late ones included, and returns their
    records alone. Files are what is saved, since a late file has lower numbers.
    """
    if packed_root is None:
        return rec.scan_records(tables.feed(spark, folder, start_seq))
    store = packed_feed.packed_store(spark, packed_root)
    found = packed_feed.pack_new_files(store, tables.feed(spark, folder))
    records = packed_feed.records_of_last_run(store) if found else store.read("records").limit(0)
    return records.where(F.col("seq") >= start_seq).select(*FEED_RECORD_COLUMNS)


def feed_pack(spark: SparkSession, folder: str, packed_root: str | None = None) -> DataFrame:
    """Pack the landed files that are new into few large ones without replays,
    and report on every landing day packed so far."""
    store = packed_feed.packed_store(spark, packed_root or new_run_dir(spark, "packed-feed"))
    packed_feed.pack_new_files(store, tables.feed(spark, folder))
    return packed_feed.landing_days(store)


def catalog_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every version of every puzzle with the time it was current."""
    return history.catalog_history(cat.to_token_form(tables.stored_puzzles(spark, folder)), tables.feed(spark, folder))


def _file_counts(feed: DataFrame) -> DataFrame:
    """Per landed file its rows, distinct records, rejects and puzzles."""
    valid = rec.is_valid()
    return feed.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("rows"), F.countDistinct("seq").alias("records"),
        F.countDistinct(F.when(~valid, F.col("seq"))).alias("rejects"),
        F.countDistinct(F.when(valid, F.col("puzzle_id"))).alias("puzzles"))


def feed_load_resumable(spark: SparkSession, folder: str, store_root: str | None = None,
                        batches: int = LOAD_BATCHES) -> DataFrame:
    """Load the landed files in ``batches`` groups and account for each file.

    Every group is added to the catalogue under ``store_root`` as one version;
    then its files are saved as loaded. A run after a stop
    passes over saved files. Files are what is saved, not sequence numbers, so
    a file that lands late is loaded although its numbers are lower. A group
    that was published but not saved is merged again, which changes nothing.
    Once all files are loaded, the saved progress is cleared.

    Returns per ``source_file`` its counts, and in ``newest`` how many of its
    records are the newest of their puzzle in the whole feed.
    """
    root = store_root or new_run_dir(spark, "load")
    store, progress = catalog_store(spark, f"{root}/catalog"), VersionedStore(spark, f"{root}/progress")
    feed = tables.feed(spark, folder)
    for number in range(batches):
        batch = feed.where(F.pmod(F.xxhash64("source_file"), F.lit(batches)) == number)
        saved = None if progress.latest_version() is None else progress.read("files")
        if saved is not None:
            loaded = saved.select(F.col("source_file").alias("loaded"))
            batch = batch.join(loaded, F.col("source_file").eqNullSafe(F.col("loaded")), "left_anti")
        if batch.isEmpty():
            continue
        add_batch(store, folder, batch)
        files = _file_counts(batch)
        progress.publish({"files": files if saved is None else saved.unionByName(files)})
    if progress.latest_version() is None:
        return _file_counts(feed).withColumn("newest", F.lit(0).cast("bigint"))
    files = progress.read("files")
    newest = (feed.where(rec.is_valid()).select("source_file", "puzzle_id", "seq")
              .join(store.read("puzzles").select("puzzle_id", "seq"), ["puzzle_id", "seq"], "left_semi")
              .groupBy("source_file").agg(F.countDistinct("seq").alias("newest")))
    report = (files.unionByName(newest, allowMissingColumns=True).groupBy("source_file")
              .agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("rows", "records", "rejects", "puzzles", "newest")]))
    progress.publish({"files": files.limit(0), "report": report})
    return progress.read("report")


def catalog_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Puzzles the batch load inserts or changes, old and new ratings."""
    loaded = ingested(spark, folder)["puzzles"]
    stored = cat.to_token_form(tables.stored_puzzles(spark, folder))
    return changes_between(loaded, stored)
