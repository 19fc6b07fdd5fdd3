"""Live puzzles-per-theme counts over the landed feed.

Every micro-batch is reduced to the newest valid record per puzzle id and
compared with what earlier batches hold for these ids: -1 for each theme a
puzzle lost, +1 for each it gained. A record with a lower seq than the one
held changes nothing, so late files never undo a decided count. The current
counts are the sums of these changes.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fianchetto.functions.tokens import element_tokens
from fianchetto.operators.records import is_valid
from fianchetto.sources.parts import BatchParts
from fianchetto.streaming.common import landed_stream, run_available


def newest_themes(records: DataFrame) -> DataFrame:
    """The record with the highest seq per puzzle; combines before the
    shuffle, so an id with very many records costs no more than others."""
    newest = records.groupBy("puzzle_id").agg(F.max_by(F.struct("seq", "themes"), "seq").alias("newest"))
    return newest.select("puzzle_id", "newest.seq", "newest.themes")


def theme_changes(incoming: DataFrame, held: DataFrame) -> DataFrame:
    """``theme, delta`` when ``incoming`` records meet those ``held``; both
    have one row per puzzle."""
    held = held.select("puzzle_id", F.col("seq").alias("held_seq"), F.col("themes").alias("held_themes"))
    newer = incoming.join(held, "puzzle_id", "left").where("held_seq is null or seq > held_seq")
    old = F.coalesce("held_themes", F.array().cast("array<string>"))
    gained = newer.select(F.explode(F.array_except("themes", old)).alias("theme"), F.lit(1).alias("delta"))
    lost = newer.select(F.explode(F.array_except(old, "themes")).alias("theme"), F.lit(-1).alias("delta"))
    return gained.unionByName(lost).groupBy("theme").agg(F.sum("delta").alias("delta"))


def stream_theme_counts(spark: SparkSession, landing: str, store_root: str, checkpoint: str,
                        max_files_per_trigger: int | None = None,
                        on_written: Callable[[int], None] | None = None) -> DataFrame:
    """Count everything landed so far; returns ``theme, puzzles``.

    ``on_written(batch_id)`` is called after each batch is written, before
    its progress is recorded.
    """
    newest = BatchParts(spark, f"{store_root}/newest")
    changes = BatchParts(spark, f"{store_root}/changes")

    def count(batch: DataFrame, batch_id: int) -> None:
        newest.write(newest_themes(batch), batch_id)
        parts = newest.read()
        incoming = parts.where(F.col("batch") == batch_id).drop("batch")
        earlier = parts.where(F.col("batch") < batch_id).join(incoming.select("puzzle_id"), "puzzle_id", "left_semi")
        changes.write(theme_changes(incoming, newest_themes(earlier)), batch_id)
        if on_written is not None:
            on_written(batch_id)

    records = landed_stream(spark, landing, max_files_per_trigger=max_files_per_trigger) \
        .where(is_valid()).select("puzzle_id", "seq", element_tokens("themes").alias("themes"))
    run_available(records.writeStream.foreachBatch(count), checkpoint)
    written = changes.read()
    if written is None:
        return spark.createDataFrame([], "theme string, puzzles bigint")
    return written.groupBy("theme").agg(F.sum("delta").alias("puzzles")).where("puzzles > 0")
