"""Filtering the catalogue by tag and rating, on the puzzles' own tags or
through the link tables, and paging through the matches.

An empty theme or opening means no filter on that tag.  Tags compare whole
and case-sensitively.  The rating range includes both ends and a NULL
rating never matches.  The rating predicate reaches the Parquet scan; the
tag predicate runs on the scanned rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fianchetto.functions.tokens import tokens
from fianchetto.operators.ordering import number_sorted
from fianchetto.sources.schemas import STORED_COLUMNS


def in_range(lo: int, hi: int, col: str = "rating") -> Column:
    return F.col(col).isNotNull() & F.col(col).between(F.lit(lo), F.lit(hi))


def match_condition(theme: str | None, opening: str | None, lo: int, hi: int) -> Column:
    """Predicate of a match on a flat stored puzzle row."""
    cond = in_range(lo, hi)
    if theme:
        cond = cond & F.array_contains(tokens("themes"), F.lit(theme))
    if opening:
        cond = cond & F.array_contains(tokens("opening_tags"), F.lit(opening))
    return cond


def filter_puzzles(puzzles: DataFrame, theme: str | None, opening: str | None,
                   lo: int, hi: int) -> DataFrame:
    """Flat stored puzzles in ``[lo, hi]`` that carry the theme and opening."""
    return puzzles.where(match_condition(theme, opening, lo, hi))


def filter_by_links(puzzles: DataFrame, theme_links: DataFrame | None, opening_links: DataFrame | None,
                    theme: str | None, opening: str | None, lo: int, hi: int) -> DataFrame:
    """The filter as the link tables answer it.

    With a theme, the range is tested on the theme link's copied rating (so a
    stale copy decides); with only an opening, on the opening link's; with
    neither, on the puzzle's own rating.  Links with a NULL rating never
    match.  Each match carries that deciding rating as ``link_rating`` and the
    puzzle's stored columns.
    """
    if not theme and not opening:
        return filter_puzzles(puzzles, None, None, lo, hi).withColumn("link_rating", F.col("rating"))
    if theme:
        keyed = (theme_links.where((F.col("theme") == F.lit(theme)) & in_range(lo, hi))
                 .select("puzzle_id", F.col("rating").alias("link_rating")))
        if opening:
            keyed = keyed.join(
                opening_links.where(F.col("opening") == F.lit(opening)).select("puzzle_id"),
                "puzzle_id", "left_semi")
    else:
        keyed = (opening_links.where((F.col("opening") == F.lit(opening)) & in_range(lo, hi))
                 .select("puzzle_id", F.col("rating").alias("link_rating")))
    return puzzles.join(keyed, "puzzle_id", "inner").select(*STORED_COLUMNS, "link_rating")


def paginate(matches: DataFrame, limit: int | None, offset: int = 0) -> DataFrame:
    """One page of matches in (rating, puzzle_id) order, numbered from 1.

    Counts per rating tell which ratings the page covers and at which position
    each starts; only their rows are ranked, so a deep page costs what the
    first one does. Without a limit every match is returned and the offset
    ignored.
    """
    cols = matches.columns
    if limit is None:
        return number_sorted(matches, ["rating", "puzzle_id"]).select("position", *cols)
    # One row per rating value: a window over them all stays small.
    until = F.sum("count").over(Window.orderBy("rating"))
    covered = (matches.groupBy("rating").count().select("rating", until.alias("until"), (until - F.col("count")).alias("before"))
               .where((F.col("until") > offset) & (F.col("before") < offset + limit)).select("rating", "before"))
    rank = F.row_number().over(Window.partitionBy("rating").orderBy("puzzle_id"))
    return (matches.join(covered, "rating").withColumn("position", F.col("before") + rank)
            .where(F.col("position").between(offset + 1, offset + limit)).select("position", *cols))
