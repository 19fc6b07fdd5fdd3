"""Releasing the catalogue: from the landed feed to answered requests, and what
a release would change before it is published."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fianchetto.operators import catalog as cat
from fianchetto.operators import requests as rq
from fianchetto.operators.records import normalize_valid
from fianchetto.plans.catalog import snapshot_refresh
from fianchetto.plans.load import CATALOG_TABLES, ingested, initial_catalog, merge_batch, publish_catalog
from fianchetto.session import new_run_dir
from fianchetto.sources import tables
from fianchetto.sources.store import VersionedStore


def release(spark: SparkSession, folder: str, root: str) -> VersionedStore:
    """Load the feed of ``folder`` on top of the catalogue published at
    ``root`` (at first, on the stored one), complete both link tables, give
    every link its puzzle's rating, and publish all of it as one version.

    After that the metadata snapshot is made anew from the published version,
    under ``root/snapshot``. Releasing the same feed again changes no row.
    """
    store = tables.catalog_store(spark, root)
    feed = tables.feed(spark, folder).persist(StorageLevel.MEMORY_AND_DISK)
    state = store.read_all(CATALOG_TABLES) or initial_catalog(spark, folder)
    loaded = merge_batch(state, feed)
    puzzles = loaded["puzzles"].persist(StorageLevel.MEMORY_AND_DISK)
    try:
        for name, tags in (("theme_links", ("themes", "theme")), ("opening_links", ("openings", "opening"))):
            links = cat.refreshed_links(state[name], normalize_valid(feed), puzzles, *tags)
            loaded[name] = links.withColumn("seq", F.lit(None).cast("bigint"))
        publish_catalog(store, {**loaded, "puzzles": puzzles}, note="release")
    finally:
        puzzles.unpersist()
        feed.unpersist()
    snapshot_refresh(spark, root, f"{root}/snapshot")
    return store


def catalog_release(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Release the catalogue, then answer every logged request from it."""
    root = root or new_run_dir(spark, "release")
    release(spark, folder, root)
    return rq.request_selection_by_links(
        tables.requests(spark, folder), tables.stored_puzzles(spark, root), tables.theme_links(spark, root),
        tables.opening_links(spark, root), current=True).drop("link_rating")


def release_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Per request, how its selection would change if the feed were loaded:
    puzzles kept, dropped, added, and kept with another rating. Nothing is
    published."""
    requests = tables.requests(spark, folder)
    loaded = cat.to_flat_form(ingested(spark, folder)["puzzles"]).checkpoint()
    before = rq.request_selection(requests, tables.stored_puzzles(spark, folder), by_request=True)
    after = rq.request_selection(requests, loaded, by_request=True)
    return rq.selection_changes(requests, before, after)
