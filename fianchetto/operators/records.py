"""Validating, normalising and quarantining landed feed records.

A record is loadable when its puzzle id is neither NULL nor empty and its
rating is not NULL.  Replays carry the seq of the record they repeat and are
exact copies, so one row per distinct seq stands for all of them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pyspark.sql.types import StringType, StructType

from fianchetto.functions.tokens import any_tokens
from fianchetto.sources.schemas import FEED_RECORD_COLUMNS, TAGS


def has_id() -> Column:
    return F.col("puzzle_id").isNotNull() & (F.col("puzzle_id") != "")


def is_valid() -> Column:
    """Predicate of a loadable record."""
    return has_id() & F.col("rating").isNotNull()


def reject_reason() -> Column:
    """Why a record cannot be loaded; NULL for a loadable record."""
    return (F.when(~has_id() | F.col("puzzle_id").isNull(), F.lit("missing_id"))
            .when(F.col("rating").isNull(), F.lit("missing_rating")))


def distinct_records(feed: DataFrame) -> DataFrame:
    """One row per seq.  Replays are exact copies, so any copy will do."""
    return feed.dropDuplicates(["seq"])


def scan_records(feed: DataFrame) -> DataFrame:
    """The six record fields and seq of each distinct record, unchanged."""
    return distinct_records(feed.select(*FEED_RECORD_COLUMNS))


def normalized_columns(schema: StructType | None = None) -> list[Column]:
    """One representation for every loadable record: token arrays for moves
    and tags, an integer rating, empty text for a missing position.

    Moves and tags may arrive as lists or as text; with ``schema`` the
    tokeniser is chosen from each column's type, otherwise the landed
    feed's types (text moves, list tags) are assumed.
    """
    def kind(name, default):
        return schema[name].dataType if schema is not None and name in schema.fieldNames() else default

    return [
        F.col("seq"),
        F.col("puzzle_id"),
        F.coalesce(F.col("fen"), F.lit("")).alias("fen"),
        any_tokens("moves", kind("moves", StringType()), distinct=False).alias("moves"),
        F.col("rating").try_cast("int").alias("rating"),
        any_tokens("themes", kind("themes", TAGS)).alias("themes"),
        any_tokens("opening_tags", kind("opening_tags", TAGS)).alias("openings"),
    ]


def normalize_valid(feed: DataFrame) -> DataFrame:
    """Normalised loadable records, every copy of a replay kept.

    Used where the consumer is insensitive to replays (newest-per-id and
    first-per-pair aggregations), which saves a shuffle on seq.
    """
    return feed.where(is_valid()).select(*normalized_columns(feed.schema))


def feed_normalize(feed: DataFrame) -> DataFrame:
    """One normalised row per distinct seq of the loadable records."""
    return distinct_records(feed.where(is_valid()).select(*FEED_RECORD_COLUMNS)) \
        .select(*normalized_columns(feed.schema))


def feed_rejects(feed: DataFrame) -> DataFrame:
    """One row per distinct seq of the records that cannot be loaded, with the
    reason, the file it came in and when that file landed."""
    bad = feed.where(~is_valid() | F.col("rating").isNull() | F.col("puzzle_id").isNull())
    return (distinct_records(bad.select("seq", "puzzle_id", "rating", "source_file", "landed_at"))
            .select("seq", "puzzle_id", reject_reason().alias("reason"),
                    "source_file", "landed_at"))
