"""A folder of tables published together as numbered versions.

Parquet has no transactions, and overwriting a table that is being read
fails.  So every write goes into a new folder, one sub-folder per table, and
only when all of them are written is the next version appended to the
``_manifest`` table.  Readers take the newest version the manifest names, so
they never see a mix of versions or a half-written one.  A writer that dies
before the manifest row leaves a folder that nothing names.  One writer at a
time is assumed.

A version is made of parts.  ``publish`` writes whole tables as one part;
``append`` adds a part that holds only what a batch brings.  Readers merge the
parts of a table by the rule the store was given for it.  Every ``FAN_IN``
parts of one size become one that is so much larger, so a row is rewritten as
often as the number of batches has digits, and readers see few parts.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, Row, SparkSession
from pyspark.sql import functions as F

MANIFEST = "_manifest"
MANIFEST_SCHEMA = ("version int, table_name string, rows bigint, note string, committed_at timestamp, "
                   "parts array<struct<folder: string, batches: int>>")
FAN_IN = 8


class VersionedStore:
    """Tables under ``root``.  ``merge`` has, for each table that grows by
    parts, a function from the rows of all its parts to the table."""

    def __init__(self, spark: SparkSession, root: str, merge: dict[str, Callable[[DataFrame], DataFrame]] | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.merge = merge or {}
        self._published: int | None = None
        self.last_counts: dict[str, int] = {}

    def _manifest(self) -> DataFrame | None:
        try:
            return self.spark.read.schema(MANIFEST_SCHEMA).parquet(f"{self.root}/{MANIFEST}")
        except AnalysisException:
            return None

    def latest_version(self) -> int | None:
        """The newest published version.  A store that has just published
        knows it without reading the manifest (one writer is assumed)."""
        if self._published is not None:
            return self._published
        m = self._manifest()
        if m is None:
            return None
        row = m.agg(F.max("version").alias("v")).first()
        return None if row is None or row["v"] is None else int(row["v"])

    def parts(self, version: int | None = None) -> list[Row]:
        """The parts of a version, oldest first: their folders, and how many
        batches each holds, 0 for whole tables."""
        v = self.latest_version() if version is None else version
        if v is None:
            raise FileNotFoundError(f"nothing published under {self.root}")
        return self._manifest().where(F.col("version") == v).first()["parts"]

    def _read(self, name: str, parts: list[Row]) -> DataFrame:
        """The rows of a table in some parts, merged if there are several."""
        first, *others = [self.spark.read.parquet(f"{self.root}/{part['folder']}/{name}") for part in parts]
        for other in others:
            first = first.unionByName(other)
        return self.merge[name](first) if others else first

    def read(self, name: str, version: int | None = None) -> DataFrame:
        """Table ``name`` of the given (default: newest published) version."""
        return self._read(name, self.parts(version))

    def read_newest(self, name: str) -> DataFrame:
        """Table ``name`` in the newest part alone: what the last ``append``
        brought, and the parts it was merged with if it was."""
        return self._read(name, self.parts()[-1:])

    def read_all(self, names: list[str]) -> dict[str, DataFrame] | None:
        v = self.latest_version()
        if v is None:
            return None
        parts = self.parts(v)
        return {n: self._read(n, parts) for n in names}

    def _write(self, tables: dict[str, DataFrame], layout: dict[str, list[str]] | None, parts: list[Row], batches: int, note: str) -> int:
        """Write the tables as one more part after ``parts``, then publish."""
        latest = self.latest_version()
        version = 1 if latest is None else latest + 1
        folder = f"v{version:08d}-{uuid.uuid4().hex[:12]}"
        counts = {}
        for name, df in tables.items():
            cols = (layout or {}).get(name)
            # Range partitioning samples its input before shuffling it; keeping
            # the input on executor storage stops the plan from running twice.
            # A table that the caller keeps there already stays the caller's.
            keep = bool(cols) and not (df.storageLevel.useMemory or df.storageLevel.useDisk)
            src = df.persist(StorageLevel.MEMORY_AND_DISK) if keep else df
            rows = Observation()
            try:
                out = src.repartitionByRange(*cols).sortWithinPartitions(*cols) if cols else src
                out.observe(rows, F.count(F.lit(1)).alias("rows")).write.option("compression", "zstd").parquet(f"{self.root}/{folder}/{name}")
            finally:
                if keep:
                    src.unpersist()
            counts[name] = rows.get["rows"]
        parts = [*parts, Row(folder=folder, batches=batches)]
        now = dt.datetime.now(dt.timezone.utc)
        entry = self.spark.createDataFrame([(version, name, int(rows), note, now, parts) for name, rows in counts.items()], MANIFEST_SCHEMA)
        entry.coalesce(1).write.mode("append").parquet(f"{self.root}/{MANIFEST}")
        self._published, self.last_counts = version, counts
        return version

    def publish(self, tables: dict[str, DataFrame], layout: dict[str, list[str]] | None = None,
                note: str = "") -> int:
        """Write every table whole into the next version, then publish it.

        ``layout`` names, per table, the columns its files are range-split
        and sorted by, so Parquet row-group statistics prune lookups on them.
        Returns the published version number.
        """
        return self._write(tables, layout, [], 0, note)

    def append(self, tables: dict[str, DataFrame], layout: dict[str, list[str]] | None = None, note: str = "") -> int:
        """Publish a version with one more part, which holds a batch's rows of
        the same tables. Parts of one size that are many enough are merged with
        it. Adding a batch twice is harmless if the merge rules are idempotent.
        """
        parts, size, merged = list(self.parts()), 1, []
        while len(parts) >= FAN_IN - 1 and all(part["batches"] == size for part in parts[1 - FAN_IN:]):
            merged = parts[1 - FAN_IN:] + merged
            parts = parts[:1 - FAN_IN]
            size *= FAN_IN
        if merged:
            tables = {name: self.merge[name](self._read(name, merged).unionByName(df)) for name, df in tables.items()}
        return self._write(tables, layout, parts, size, note)

    def published_counts(self, version: int | None = None) -> DataFrame:
        """Rows written per table of a published version."""
        m = self._manifest()
        v = self.latest_version() if version is None else version
        return m.where(F.col("version") == v).select("table_name", "rows")
