"""The catalogue through time: every version of a puzzle and when it held.

A record is current from its landing until one with a higher seq lands. So the
question for each record is when the first of the later records landed. One
puzzle may carry a large share of the feed, and a window over its whole history
would be one task. The seqs are therefore cut into blocks of fixed length:
windows look inside a block, and one row per puzzle and block carries the
result from block to block.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fianchetto.operators.catalog import RECORD_FIELDS, last_written
from fianchetto.operators.feed_audit import valid_landings
from fianchetto.operators.records import feed_normalize

SEQ_BLOCK = 1 << 20
BLOCK = ["puzzle_id", "block"]


def current_periods(landings: DataFrame, seq_block: int = SEQ_BLOCK) -> DataFrame:
    """``seq, puzzle_id, block, valid_from, valid_to`` of the records that were
    ever current; ``landings`` has one row per seq with its ``landed_at``. A
    record that landed together with a later one, or after it, never was."""
    landings = landings.select("seq", "puzzle_id", "landed_at", F.floor(F.col("seq") / seq_block).alias("block"))
    later_rows = Window.partitionBy(*BLOCK).orderBy(F.desc("seq")).rowsBetween(Window.unboundedPreceding, -1)
    later_blocks = Window.partitionBy("puzzle_id").orderBy(F.desc("block")).rowsBetween(Window.unboundedPreceding, -1)
    blocks = (landings.groupBy(*BLOCK).agg(F.min("landed_at").alias("first"))
              .select(*BLOCK, F.min("first").over(later_blocks).alias("after_block")))
    return (landings.withColumn("in_block", F.min("landed_at").over(later_rows)).join(blocks, BLOCK)
            .select("seq", *BLOCK, F.col("landed_at").alias("valid_from"), F.least("in_block", "after_block").alias("valid_to"))
            .where(F.col("valid_to").isNull() | (F.col("valid_to") > F.col("valid_from"))))


def catalog_history(stored: DataFrame, feed: DataFrame, seq_block: int = SEQ_BLOCK) -> DataFrame:
    """Versions of every puzzle, numbered in time order.

    ``stored`` (token form) is the catalogue before the feed: version 1 of its
    puzzles, current until their first valid record lands.
    """
    landings = valid_landings(feed)
    stored = last_written(stored)
    # Three steps below read the periods; they are narrow rows.
    periods = current_periods(landings, seq_block).checkpoint(eager=True)
    earlier_blocks = Window.partitionBy("puzzle_id").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    before = (periods.groupBy(*BLOCK).count().join(stored.select("puzzle_id", F.lit(1).alias("known")), "puzzle_id", "left")
              .select(*BLOCK, (F.coalesce(F.sum("count").over(earlier_blocks), F.lit(0)) + F.coalesce("known", F.lit(0))).alias("before")))
    in_block = F.row_number().over(Window.partitionBy(*BLOCK).orderBy("seq"))
    numbered = (periods.withColumn("in_block", in_block).join(before, BLOCK)
                .select("seq", (F.col("before") + F.col("in_block")).cast("int").alias("version"), "valid_from", "valid_to"))
    columns = ["puzzle_id", "version", "seq", "valid_from", "valid_to", *RECORD_FIELDS]
    first = periods.groupBy("puzzle_id").agg(F.min("valid_from").alias("valid_to"))
    old = (stored.join(first, "puzzle_id", "left").withColumn("version", F.lit(1))
           .withColumn("valid_from", F.lit(None).cast("timestamp")))
    return feed_normalize(feed).join(numbered, "seq").select(*columns).unionByName(old.select(*columns))
