"""The catalogue's puzzle table and link tables: token form, upserts and
link maintenance.

Two conflict rules hold.  Puzzles keep the *last* write: the record with the
highest seq replaces the whole row, whatever order records arrive in.  Link
rows keep the *first* write: a (puzzle, tag) pair is added once, with the
rating of its lowest-seq record, and links are never deleted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fianchetto.functions.tokens import distinct_tokens, tokens
from fianchetto.sources.schemas import PUZZLE_COLUMNS

RECORD_FIELDS = ["fen", "moves", "rating", "themes", "openings"]
TOKEN_FIELDS = ["moves", "themes", "openings"]


def to_token_form(stored: DataFrame) -> DataFrame:
    """Flat stored rows in token form: moves, themes and openings as arrays
    (tag repeats removed, first kept) and no seq."""
    return stored.select(
        "puzzle_id",
        "fen",
        tokens("moves").alias("moves"),
        F.col("rating").cast("int").alias("rating"),
        distinct_tokens("themes").alias("themes"),
        distinct_tokens("opening_tags").alias("openings"),
        F.lit(None).cast("bigint").alias("seq"),
    )


def to_flat_form(puzzles: DataFrame) -> DataFrame:
    """Token-form puzzles as flat rows: tokens joined by a space."""
    return puzzles.select(
        "puzzle_id", "fen", F.array_join("moves", " ").alias("moves"), "rating",
        F.array_join("themes", " ").alias("themes"), F.array_join("openings", " ").alias("opening_tags"))


def newest_per_puzzle(records: DataFrame) -> DataFrame:
    """The record with the highest seq for each puzzle id.

    ``max_by`` aggregates partially before the shuffle, so an id with
    millions of revisions costs one row per map task, not one hot reducer.
    """
    newest = records.groupBy("puzzle_id").agg(
        F.max_by(F.struct(*RECORD_FIELDS, "seq"), F.col("seq")).alias("r"))
    return newest.select("puzzle_id", *[F.col(f"r.{c}").alias(c) for c in RECORD_FIELDS + ["seq"]])


def upsert_puzzles(target: DataFrame, records: DataFrame) -> DataFrame:
    """Apply normalised records to a token-form puzzle table.

    Target rows and records are unioned and one ``max_by`` per id keeps the
    row with the highest seq (rows without a seq always lose), so
    re-applying the same or an older batch changes nothing.  The
    aggregation combines map-side, so an id with millions of revisions
    costs one row per map task and there is a single shuffle.
    """
    return last_written(target.select(*PUZZLE_COLUMNS).unionByName(records.select(*PUZZLE_COLUMNS)))


def last_written(rows: DataFrame) -> DataFrame:
    """Of token-form rows with the same id, the one with the highest seq; rows
    without a seq are older than any. Tokens move as one text, which takes far
    less room than an array of them."""
    order = F.coalesce(F.col("seq"), F.lit(-(2 ** 63)))
    record = [F.array_join(c, " ").alias(c) if c in TOKEN_FIELDS else F.col(c) for c in RECORD_FIELDS]
    winner = rows.select("puzzle_id", *record, "seq").groupBy("puzzle_id").agg(F.max_by(F.struct(*RECORD_FIELDS, "seq"), order).alias("r"))
    return winner.select("puzzle_id", *[
        (F.array_remove(F.split(f"r.{c}", " "), "") if c in TOKEN_FIELDS else F.col(f"r.{c}")).alias(c) for c in RECORD_FIELDS + ["seq"]])


def record_links(records: DataFrame, tags_col: str, tag: str) -> DataFrame:
    """One row per (puzzle, tag, record): every version of every record."""
    return records.select("puzzle_id", F.explode(tags_col).alias(tag), "rating", "seq")


def first_links(records: DataFrame, tags_col: str, tag: str) -> DataFrame:
    """For each (puzzle, tag) pair seen in the records, the rating and seq of
    its lowest-seq record.  Partial aggregation keeps hot pairs cheap."""
    pairs = record_links(records, tags_col, tag)
    first = pairs.groupBy("puzzle_id", tag).agg(
        F.min_by(F.struct("rating", "seq"), F.col("seq")).alias("r"))
    return first.select("puzzle_id", tag, F.col("r.rating").alias("rating"), F.col("r.seq").alias("seq"))


def insert_new_links(links: DataFrame, records: DataFrame, tags_col: str, tag: str) -> DataFrame:
    """Add to a link table the pairs of the records it lacks, first write wins.

    ``links`` may carry a ``seq`` column naming the record that created each
    link (NULL for links of unknown origin).  A feed-created link is replaced
    only by a record of the same pair with a lower seq, so batches applied in
    any order, or twice, give the same table as one load of everything.
    Links of unknown origin are never touched.  Incoming pairs are first
    reduced to one row per pair by a partial aggregation, so the hot
    puzzle's many revisions shrink before any shuffle.
    """
    if "seq" not in links.columns:
        links = links.withColumn("seq", F.lit(None).cast("bigint"))
    fixed = links.where(F.col("seq").isNull()).select("puzzle_id", tag, "rating", "seq")
    loaded = links.where(F.col("seq").isNotNull()).select("puzzle_id", tag, "rating", "seq")
    incoming = first_links(records, tags_col, tag).join(fixed.select("puzzle_id", tag),
                                                        ["puzzle_id", tag], "left_anti")
    merged = (loaded.unionByName(incoming)
              .groupBy("puzzle_id", tag)
              .agg(F.min_by(F.struct("rating", "seq"), F.col("seq")).alias("r"))
              .select("puzzle_id", tag, F.col("r.rating").alias("rating"), F.col("r.seq").alias("seq")))
    return fixed.unionByName(merged)


def first_written(links: DataFrame, tag: str) -> DataFrame:
    """Of link rows with the same puzzle and tag, the one with the lowest seq;
    links of unknown origin, without a seq, are older than any."""
    order = F.coalesce(F.col("seq"), F.lit(-(2 ** 63)))
    first = links.groupBy("puzzle_id", tag).agg(F.min_by(F.struct("rating", "seq"), order).alias("r"))
    return first.select("puzzle_id", tag, F.col("r.rating").alias("rating"), F.col("r.seq").alias("seq"))


def puzzle_tags(puzzles: DataFrame, text_col: str, tag: str) -> DataFrame:
    """One row per flat stored puzzle and distinct tag token, with its rating."""
    return puzzles.select("puzzle_id", F.explode(distinct_tokens(text_col)).alias(tag), "rating")


def backfill_links(links: DataFrame, puzzles: DataFrame, text_col: str, tag: str) -> DataFrame:
    """Add every (puzzle, tag) pair of the flat catalogue that the link table
    lacks, with a NULL rating.  Nothing is deleted; repeating changes nothing."""
    pairs = puzzle_tags(puzzles, text_col, tag).select("puzzle_id", tag)
    missing = pairs.join(links.select("puzzle_id", tag), ["puzzle_id", tag], "left_anti")
    return links.select("puzzle_id", tag, "rating").unionByName(
        missing.withColumn("rating", F.lit(None).cast("int")))


def backfill_link_ratings(links: DataFrame, puzzles: DataFrame, tag: str) -> DataFrame:
    """Overwrite every link's rating with its puzzle's current rating; links
    of unknown ids, and of puzzles without a rating, get NULL."""
    base = links.select("puzzle_id", tag) if "rating" in links.columns else links
    ratings = puzzles.select("puzzle_id", F.col("rating").cast("int").alias("rating"))
    return base.join(ratings, "puzzle_id", "left").select("puzzle_id", tag, "rating")


def refreshed_links(links: DataFrame, records: DataFrame, puzzles: DataFrame, tags_col: str, tag: str) -> DataFrame:
    """A link table brought up to date with token-form ``puzzles`` into which
    ``records`` were loaded: the pairs of the records and of the puzzles that it
    lacks are added, and every link gets its puzzle's rating.

    The same links as :func:`insert_new_links`, :func:`backfill_links` and
    :func:`backfill_link_ratings` give one after another, but every pair is
    moved once for all three. A link of unknown origin that is there twice stays.
    """
    def pairs(rows):
        return rows.select("puzzle_id", F.explode(tags_col).alias(tag), F.lit(0).alias("copies"))

    stored = links.select("puzzle_id", tag, F.when(F.col("seq").isNull(), 1).otherwise(0).alias("copies"))
    found = stored.unionByName(pairs(records)).unionByName(pairs(puzzles)).groupBy("puzzle_id", tag).agg(F.sum("copies").cast("int").alias("copies"))
    rated = found.join(puzzles.select("puzzle_id", "rating"), "puzzle_id", "left")
    return rated.select("puzzle_id", tag, "rating", F.explode(F.sequence(F.lit(1), F.greatest("copies", F.lit(1))))).drop("col")


def audit_links(links: DataFrame, puzzles: DataFrame, text_col: str, tag: str) -> DataFrame:
    """Every disagreement between a link table and the flat catalogue.

    Statuses: ``orphan`` (link of an unknown id), ``stale_tag`` (link to a tag
    the puzzle no longer has), ``missing`` (tag without a link),
    ``null_rating`` and ``stale_rating`` (both present, link rating NULL or
    different while the puzzle's is not NULL).
    """
    pairs = puzzle_tags(puzzles, text_col, tag).withColumnRenamed("rating", "puzzle_rating") \
        .withColumn("has_tag", F.lit(True))
    known = puzzles.select("puzzle_id", F.col("rating").alias("known_rating"),
                           F.lit(True).alias("known"))
    lk = links.select("puzzle_id", tag, F.col("rating").alias("link_rating"),
                      F.lit(True).alias("has_link"))
    joined = (lk.join(pairs, ["puzzle_id", tag], "full_outer")
              .join(known, "puzzle_id", "left"))
    status = (F.when(F.col("has_link") & F.col("known").isNull(), F.lit("orphan"))
              .when(F.col("has_link") & F.col("has_tag").isNull(), F.lit("stale_tag"))
              .when(F.col("has_link").isNull(), F.lit("missing"))
              .when(F.col("known_rating").isNull(), F.lit(None))
              .when(F.col("link_rating").isNull(), F.lit("null_rating"))
              .when(F.col("link_rating") != F.col("known_rating"), F.lit("stale_rating")))
    return (joined.select("puzzle_id", tag, status.alias("status"), "link_rating",
                          F.col("known_rating").alias("puzzle_rating"))
            .where(F.col("status").isNotNull())
            .select("puzzle_id", tag, "status", "link_rating", "puzzle_rating"))
