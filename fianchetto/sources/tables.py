"""Readers for the tables of a catalogue folder.

A folder holds one Parquet dataset per table, or a catalogue that a load has
published there. Both are read alike: jobs that filter, sample or profile
puzzles take either folder.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fianchetto.operators import catalog as cat
from fianchetto.sources import schemas
from fianchetto.sources.store import MANIFEST, VersionedStore

# How the rows that several batches bring for one key become one.
CATALOG_MERGE = {
    "puzzles": cat.last_written,
    "theme_links": partial(cat.first_written, tag="theme"),
    "opening_links": partial(cat.first_written, tag="opening"),
    "rejects": lambda rows: rows.dropDuplicates(["seq"]),
}


def catalog_store(spark: SparkSession, root: str) -> VersionedStore:
    """The store of a loaded catalogue, for reading it or loading more."""
    return VersionedStore(spark, root, CATALOG_MERGE)


def _published(spark: SparkSession, folder: str) -> VersionedStore | None:
    """The catalogue that a load has published in ``folder``, if there is one."""
    manifest = spark._jvm.org.apache.hadoop.fs.Path(f"{folder.rstrip('/')}/{MANIFEST}")
    found = manifest.getFileSystem(spark._jsc.hadoopConfiguration()).exists(manifest)
    return catalog_store(spark, folder) if found else None


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` from ``folder`` with its declared schema."""
    return spark.read.schema(schemas.TABLES[name]).parquet(table_path(folder, name))


def tables_state(spark: SparkSession, folder: str, names: list[str]) -> str:
    """A text that changes when one of the tables does: a digest of the names,
    sizes and times of their files. The files are listed, not read."""
    paths = [table_path(folder, name) for name in names]
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(paths)
    entry = F.xxhash64("path", "length", "modificationTime")
    row = files.agg(F.bit_xor(entry).alias("digest"), F.count(F.lit(1)).alias("files")).first()
    return f"{(row['digest'] or 0) % (1 << 64):016x}-{row['files']}"


def read_feed(spark: SparkSession, path: str, start_seq: int = 0) -> DataFrame:
    """Landed feed records from ``start_seq`` onward, with the declared schema.

    The ``seq >= start_seq`` predicate reaches the Parquet scan, so row groups
    loaded in an earlier run are skipped by their statistics.
    """
    df = spark.read.schema(schemas.FEED).parquet(path)
    return df.where(F.col("seq") >= F.lit(start_seq)) if start_seq else df


def stored_puzzles(spark: SparkSession, folder: str) -> DataFrame:
    """The catalogue's puzzles in flat form, published or as stored before."""
    published = _published(spark, folder)
    return cat.to_flat_form(published.read("puzzles")) if published else read_table(spark, folder, "stored_puzzles")


def _links(spark: SparkSession, folder: str, name: str, links_root: str | None) -> DataFrame:
    store = VersionedStore(spark, f"{links_root}/{name}") if links_root else None
    if store is not None and store.latest_version() is not None:
        return store.read(name)
    published = _published(spark, folder)
    return published.read(name).drop("seq") if published else read_table(spark, folder, f"stored_{name}")


def theme_links(spark: SparkSession, folder: str, links_root: str | None = None) -> DataFrame:
    """The theme links: the newest version that a migration has published
    under ``links_root``, or else the folder's own table."""
    return _links(spark, folder, "theme_links", links_root)


def opening_links(spark: SparkSession, folder: str, links_root: str | None = None) -> DataFrame:
    return _links(spark, folder, "opening_links", links_root)


def requests(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "requests")


def saved_picks(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "saved_picks")


def feed(spark: SparkSession, folder: str, start_seq: int = 0) -> DataFrame:
    return read_feed(spark, table_path(folder, "puzzle_feed"), start_seq)
