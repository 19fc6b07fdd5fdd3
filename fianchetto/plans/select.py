"""Filtering, paging and sampling the catalogue for one request.

The default parameters are those of a typical request: the ``fork`` theme
over ratings 1000 to 2000, twenty puzzles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fianchetto.operators import sampling as smp
from fianchetto.operators import search
from fianchetto.sources import tables
from fianchetto.sources.schemas import STORED_COLUMNS

THEME = "fork"
OPENING = "Harbor_Gambit"
LO, HI, N = 1000, 2000, 20


def _puzzles(spark, folder):
    return tables.stored_puzzles(spark, folder)


def filter_rating_range(spark: SparkSession, folder: str, lo: int = 1200, hi: int = 1300) -> DataFrame:
    return search.filter_puzzles(_puzzles(spark, folder), None, None, lo, hi)


def filter_theme(spark: SparkSession, folder: str, theme: str = THEME, opening: str = "",
                 lo: int = LO, hi: int = HI) -> DataFrame:
    return search.filter_puzzles(_puzzles(spark, folder), theme, opening, lo, hi)


def filter_opening(spark: SparkSession, folder: str, theme: str = "", opening: str = OPENING,
                   lo: int = LO, hi: int = HI) -> DataFrame:
    return search.filter_puzzles(_puzzles(spark, folder), theme, opening, lo, hi)


def filter_theme_opening(spark: SparkSession, folder: str, theme: str = THEME, opening: str = OPENING,
                         lo: int = LO, hi: int = HI) -> DataFrame:
    return search.filter_puzzles(_puzzles(spark, folder), theme, opening, lo, hi)


def _by_links(spark, folder, theme, opening, lo, hi, links_root):
    return search.filter_by_links(_puzzles(spark, folder), tables.theme_links(spark, folder, links_root),
                                  tables.opening_links(spark, folder, links_root), theme, opening, lo, hi) \
        .select(*STORED_COLUMNS)


def filter_theme_by_links(spark: SparkSession, folder: str, theme: str = THEME,
                          lo: int = LO, hi: int = HI, links_root: str | None = None) -> DataFrame:
    return _by_links(spark, folder, theme, "", lo, hi, links_root)


def filter_opening_by_links(spark: SparkSession, folder: str, opening: str = OPENING,
                            lo: int = LO, hi: int = HI, links_root: str | None = None) -> DataFrame:
    return _by_links(spark, folder, "", opening, lo, hi, links_root)


def filter_theme_opening_by_links(spark: SparkSession, folder: str, theme: str = THEME,
                                  opening: str = OPENING, lo: int = LO, hi: int = HI, links_root: str | None = None) -> DataFrame:
    return _by_links(spark, folder, theme, opening, lo, hi, links_root)


def browse_page(spark: SparkSession, folder: str, theme: str = THEME, opening: str = "",
                lo: int = 1200, hi: int = 1600, limit: int | None = 50, offset: int = 100) -> DataFrame:
    """One page of the listing in (rating, puzzle_id) order."""
    matches = search.filter_puzzles(_puzzles(spark, folder), theme, opening, lo, hi)
    return search.paginate(matches, limit, offset)


def _matches(spark, folder, theme, opening, lo, hi):
    return search.filter_puzzles(_puzzles(spark, folder), theme, opening, lo, hi)


def rating_buckets(spark: SparkSession, folder: str, theme: str = THEME, opening: str = "",
                   lo: int = LO, hi: int = HI, n: int = N) -> DataFrame:
    return smp.rating_buckets(_matches(spark, folder, theme, opening, lo, hi), lo, hi, n) \
        .select("puzzle_id", "rating", "bucket")


def bucket_first_picks(spark: SparkSession, folder: str, theme: str = THEME, opening: str = "",
                       lo: int = LO, hi: int = HI, n: int = N) -> DataFrame:
    bucketed = smp.rating_buckets(_matches(spark, folder, theme, opening, lo, hi).select("puzzle_id", "rating"),
                                  lo, hi, n)
    return smp.bucket_first(bucketed).select("bucket", "puzzle_id", "rating", "bucket_matches")


def shortfall_fill(spark: SparkSession, folder: str, theme: str = THEME, opening: str = OPENING,
                   lo: int = LO, hi: int = HI, n: int = 100) -> DataFrame:
    matches = _matches(spark, folder, theme, opening, lo, hi).select("puzzle_id", "rating")
    return smp.shortfall_fill(matches, lo, hi, n).select("fill_rank", "puzzle_id", "rating")


def stratified_sample(spark: SparkSession, folder: str, theme: str = THEME, opening: str = "",
                      lo: int = LO, hi: int = HI, n: int = N) -> DataFrame:
    """The flagship: a deterministic rating-spread sample of one request."""
    picked = smp.stratified_sample(_matches(spark, folder, theme, opening, lo, hi), lo, hi, n)
    return picked.select("position", *STORED_COLUMNS, "bucket", F.col("tier").cast("int"))
