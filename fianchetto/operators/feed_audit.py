"""Reports over the landed feed: replays, version histories, late records,
and the changes a load would make to the catalogue."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fianchetto.operators.records import is_valid, normalized_columns

# Coarse landing-time bucket used to split a puzzle's history for the
# late-record search; one bucket per puzzle per hour.
LATE_BUCKET_SECONDS = 3600


def duplicate_records(feed: DataFrame) -> DataFrame:
    """Sequence numbers that landed more than once, with how often and when."""
    per = feed.groupBy("seq").agg(
        F.first("puzzle_id", ignorenulls=True).alias("puzzle_id"),
        F.count(F.lit(1)).alias("copies"),
        F.min("landed_at").alias("first_landed_at"),
        F.max("landed_at").alias("last_landed_at"))
    return per.where(F.col("copies") > 1)


def valid_landings(feed: DataFrame) -> DataFrame:
    """One row per distinct valid seq with its earliest landing time."""
    return feed.where(is_valid()).groupBy("seq").agg(
        F.first("puzzle_id").alias("puzzle_id"),
        F.first("rating").alias("rating"),
        F.min("landed_at").alias("landed_at"))


def version_history(feed: DataFrame) -> DataFrame:
    """Per puzzle id: versions, seq span, first and newest ratings and the
    number of distinct ratings.  Only partial aggregations, so an id with a
    tenth of all records is split across every map task."""
    records = feed.where(is_valid()).select("seq", "puzzle_id", "rating")
    per = records.groupBy("puzzle_id").agg(
        F.count_distinct("seq").alias("versions"),
        F.min("seq").alias("first_seq"),
        F.max("seq").alias("last_seq"),
        F.min_by("rating", "seq").alias("first_rating"),
        F.max_by("rating", "seq").alias("last_rating"))
    ratings = records.groupBy("puzzle_id", "rating").agg(F.lit(1).alias("_x")) \
        .groupBy("puzzle_id").agg(F.count(F.lit(1)).alias("distinct_ratings"))
    return per.join(ratings, "puzzle_id").select(
        "puzzle_id", "versions", "first_seq", "last_seq", "first_rating", "last_rating",
        F.col("distinct_ratings").cast("bigint"))


def late_records(feed: DataFrame, bucket_seconds: int = LATE_BUCKET_SECONDS) -> DataFrame:
    """Valid records that landed after a newer record of the same puzzle.

    For a record r the question is the highest seq of its puzzle among
    records landed strictly before r.  A single window over a puzzle's whole
    history would put a hot puzzle into one task, so the history is split
    into hourly buckets: the highest seq of every earlier bucket comes from a
    per-(puzzle, hour) aggregate and a running max over those (at most one
    row per hour of the landing span per puzzle), and only the records of
    r's own hour are scanned in a window.
    """
    recs = valid_landings(feed).withColumn(
        "_t", F.unix_micros("landed_at")).withColumn(
        "_h", F.floor(F.unix_seconds("landed_at") / bucket_seconds))
    hourly = recs.groupBy("puzzle_id", "_h").agg(F.max("seq").alias("_hmax"))
    before = Window.partitionBy("puzzle_id").orderBy("_h").rowsBetween(Window.unboundedPreceding, -1)
    prior = hourly.select("puzzle_id", "_h", F.max("_hmax").over(before).alias("_prior"))
    within = Window.partitionBy("puzzle_id", "_h").orderBy("_t").rangeBetween(Window.unboundedPreceding, -1)
    scored = recs.withColumn("_same", F.max("seq").over(within)).join(prior, ["puzzle_id", "_h"])
    newer = F.greatest(F.col("_same"), F.col("_prior"))
    return (scored.withColumn("newer_seq", newer)
            .where(F.col("newer_seq") > F.col("seq"))
            .select("seq", "puzzle_id", "landed_at", "newer_seq", F.lit(True).alias("superseded")))


def _comparable(df: DataFrame) -> DataFrame:
    return df.select("puzzle_id", F.coalesce("fen", F.lit("")).alias("fen"), "moves", "rating",
                     "themes", "openings")


def catalog_changes(loaded: DataFrame, stored_tokens: DataFrame) -> DataFrame:
    """Puzzles a load inserts or changes, with old and new ratings.  Both
    sides are in token form; a NULL position equals ''."""
    new = _comparable(loaded)
    old = _comparable(stored_tokens).select(
        "puzzle_id", *[F.col(c).alias(f"old_{c}") for c in ["fen", "moves", "rating", "themes", "openings"]],
        F.lit(True).alias("_known"))
    joined = new.join(old, "puzzle_id", "left")
    differs = ((F.col("fen") != F.col("old_fen")) | (F.col("moves") != F.col("old_moves"))
               | ~F.col("rating").eqNullSafe(F.col("old_rating"))
               | (F.col("themes") != F.col("old_themes")) | (F.col("openings") != F.col("old_openings")))
    change = F.when(F.col("_known").isNull(), F.lit("inserted")).when(differs, F.lit("updated"))
    return joined.select("puzzle_id", change.alias("change"),
                         F.col("old_rating").cast("int").alias("old_rating"),
                         F.col("rating").cast("int").alias("new_rating")) \
        .where(F.col("change").isNotNull())


def theme_rating_drift(feed: DataFrame, known: DataFrame) -> DataFrame:
    """Quartiles of the ratings of newly landed puzzles, per theme and landing
    week, and their change from the week before.

    A puzzle that is not ``known`` counts once, by its first valid record.
    Ratings are counted before they are ordered, so a window holds distinct
    ratings, not puzzles.
    """
    records = feed.where(is_valid()).select(*normalized_columns(feed.schema), "landed_at")
    first = records.groupBy("puzzle_id").agg(F.min_by(F.struct("landed_at", "rating", "themes"), F.struct("landed_at", "seq")).alias("r"))
    new = first.join(known.select("puzzle_id"), "puzzle_id", "left_anti")
    week = F.date_trunc("week", "r.landed_at").cast("date")
    counts = (new.select(F.explode("r.themes").alias("theme"), week.alias("week_start"), F.col("r.rating").alias("rating"))
              .groupBy("theme", "week_start", "rating").agg(F.count(F.lit(1)).alias("count")))
    group = Window.partitionBy("theme", "week_start")
    placed = counts.select("*", F.sum("count").over(group.orderBy("rating")).alias("up_to"), F.sum("count").over(group).alias("puzzles"))
    quartiles = placed.groupBy("theme", "week_start", "puzzles").agg(
        *[F.min(F.when(4 * F.col("up_to") >= part * F.col("puzzles"), F.col("rating"))).alias(name)
          for part, name in ((1, "q1"), (2, "median"), (3, "q3"))]).withColumn("spread", F.col("q3") - F.col("q1"))
    before = quartiles.select("theme", F.date_add("week_start", 7).alias("week_start"), F.col("median").alias("old_median"), F.col("spread").alias("old_spread"))
    return quartiles.join(before, ["theme", "week_start"], "left").select(
        "theme", "week_start", "puzzles", "q1", "median", "q3", "spread",
        (F.col("median") - F.col("old_median")).alias("median_change"), (F.col("spread") - F.col("old_spread")).alias("spread_change"))
