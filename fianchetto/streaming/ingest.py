"""Loading the feed as a resumable stream into the versioned catalogue.

Each micro-batch publishes its newest record per puzzle, its first link per
puzzle and tag, and its rejects together, as one more part of the catalogue;
readers merge the parts.  Only then does Spark record the batch's progress.  A
stop between the two replays the batch on restart, which the merges absorb, and
a late or replayed file can never undo a record with a higher seq.  The work of
a batch follows its size, not the catalogue's.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from fianchetto.plans.load import add_batch
from fianchetto.sources.schemas import PUZZLE_COLUMNS
from fianchetto.sources.store import VersionedStore
from fianchetto.sources.tables import catalog_store
from fianchetto.streaming.common import landed_stream, run_available


def stream_ingest(spark: SparkSession, landing: str, catalog_folder: str, store_root: str,
                  checkpoint: str, max_files_per_trigger: int | None = None,
                  on_published: Callable[[int, int], None] | None = None) -> VersionedStore:
    """Load every file landed in ``landing`` into the store at ``store_root``.

    The first batch starts from the stored catalogue in ``catalog_folder``.
    ``on_published(batch_id, version)`` is called after each published
    batch, before its progress is recorded.
    """
    store = catalog_store(spark, store_root)

    def merge(batch: DataFrame, batch_id: int) -> None:
        if batch.isEmpty():
            return
        version = add_batch(store, catalog_folder, batch, note=f"stream batch {batch_id}")
        if on_published is not None:
            on_published(batch_id, version)

    stream = landed_stream(spark, landing, max_files_per_trigger=max_files_per_trigger)
    run_available(stream.writeStream.foreachBatch(merge), checkpoint)
    return store


def streamed_puzzles(store: VersionedStore) -> DataFrame:
    return store.read("puzzles").select(*PUZZLE_COLUMNS)
