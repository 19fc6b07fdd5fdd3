"""Catalogue maintenance and profiles: tag explodes, link migrations and
audits, vocabularies, bounds, counts, per-tag statistics, and the snapshot
the front end loads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fianchetto.operators import catalog as cat
from fianchetto.operators import profile as prof
from fianchetto.plans.output import publish_table
from fianchetto.session import new_run_dir
from fianchetto.sources import tables
from fianchetto.sources.store import VersionedStore

EXTRACT_SIZE = 1000

THEMES = ("themes", "theme")
OPENINGS = ("opening_tags", "opening")


def _puzzles(spark, folder):
    return tables.stored_puzzles(spark, folder)


# Tag explodes -------------------------------------------------------------

def puzzle_theme_tags(spark: SparkSession, folder: str) -> DataFrame:
    return cat.puzzle_tags(_puzzles(spark, folder), *THEMES)


def puzzle_opening_tags(spark: SparkSession, folder: str) -> DataFrame:
    return cat.puzzle_tags(_puzzles(spark, folder), *OPENINGS)


# Link migrations -----------------------------------------------------------
#
# A migration publishes each link table under ``links_root``. Jobs given the
# same ``links_root`` read that table in place of the old one, the next
# migration included. Without one, each run writes to a fresh folder.

def _put_in_place(spark, links, tag, links_root, rated=False):
    name = f"{tag}_links"
    return publish_table(spark, name, links, [tag, "rating", "puzzle_id"],
                         f"{links_root}/{name}" if links_root else None, rated)


def links_backfill_themes(spark: SparkSession, folder: str, links_root: str | None = None) -> DataFrame:
    """Add missing theme links with a NULL rating and publish the table in
    place of the old one (as a new version); repeating changes nothing."""
    links = cat.backfill_links(tables.theme_links(spark, folder, links_root), _puzzles(spark, folder), *THEMES)
    return _put_in_place(spark, links, "theme", links_root)


def links_backfill_openings(spark: SparkSession, folder: str, links_root: str | None = None) -> DataFrame:
    links = cat.backfill_links(tables.opening_links(spark, folder, links_root), _puzzles(spark, folder), *OPENINGS)
    return _put_in_place(spark, links, "opening", links_root)


def links_rating_backfill_themes(spark: SparkSession, folder: str, links_root: str | None = None) -> DataFrame:
    """Every theme link's rating overwritten with its puzzle's current one;
    publishes the table and reports how many links now have a rating."""
    links = cat.backfill_link_ratings(tables.theme_links(spark, folder, links_root), _puzzles(spark, folder), "theme")
    return _put_in_place(spark, links, "theme", links_root, rated=True)


def links_rating_backfill_openings(spark: SparkSession, folder: str, links_root: str | None = None) -> DataFrame:
    links = cat.backfill_link_ratings(tables.opening_links(spark, folder, links_root), _puzzles(spark, folder), "opening")
    return _put_in_place(spark, links, "opening", links_root, rated=True)


def links_migrate(spark: SparkSession, folder: str, links_root: str | None = None) -> DataFrame:
    """The whole migration of an older catalogue: complete both link tables,
    refresh every link's rating and publish the tables in place of the old
    ones. Returns the links of both, by ``kind``.

    Link tables without a rating column are accepted. A run after a stop
    between the two tables, or after a finished run, gives the same result.
    """
    puzzles, written = _puzzles(spark, folder), []
    for (text_col, tag), old in ((THEMES, tables.theme_links), (OPENINGS, tables.opening_links)):
        links = cat.backfill_links(old(spark, folder, links_root), puzzles, text_col, tag)
        links = _put_in_place(spark, cat.backfill_link_ratings(links, puzzles, tag), tag, links_root, rated=True)
        written.append(links.select(F.lit(tag).alias("kind"), "puzzle_id", F.col(tag).alias("tag"), "rating"))
    return written[0].union(written[1])


def links_audit_themes(spark: SparkSession, folder: str, links_root: str | None = None) -> DataFrame:
    return cat.audit_links(tables.theme_links(spark, folder, links_root), _puzzles(spark, folder), *THEMES)


def links_audit_openings(spark: SparkSession, folder: str, links_root: str | None = None) -> DataFrame:
    return cat.audit_links(tables.opening_links(spark, folder, links_root), _puzzles(spark, folder), *OPENINGS)


# Profiles ------------------------------------------------------------------

def table_counts(spark: SparkSession, folder: str, links_root: str | None = None) -> DataFrame:
    return prof.table_counts({
        "stored_puzzles": _puzzles(spark, folder),
        "stored_theme_links": tables.theme_links(spark, folder, links_root),
        "stored_opening_links": tables.opening_links(spark, folder, links_root),
    })


def theme_profile(spark: SparkSession, folder: str) -> DataFrame:
    return prof.tag_profile(_puzzles(spark, folder), *THEMES)


def opening_profile(spark: SparkSession, folder: str) -> DataFrame:
    return prof.tag_profile(_puzzles(spark, folder), *OPENINGS)


def theme_opening_matrix(spark: SparkSession, folder: str) -> DataFrame:
    return prof.theme_opening_matrix(_puzzles(spark, folder))


def rating_histogram(spark: SparkSession, folder: str) -> DataFrame:
    return prof.rating_histogram(_puzzles(spark, folder))


def solution_length_profile(spark: SparkSession, folder: str) -> DataFrame:
    return prof.solution_length_profile(_puzzles(spark, folder))


def theme_courses(spark: SparkSession, folder: str) -> DataFrame:
    """A course of worksheets for every theme, written as one table."""
    return publish_table(spark, "theme_courses", prof.theme_courses(_puzzles(spark, folder)), ["theme", "sheet", "position"])


def approx_rating_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return prof.rating_quantiles(_puzzles(spark, folder))


def tag_case_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    return prof.tag_case_conflicts(_puzzles(spark, folder), tables.requests(spark, folder))


def catalog_summary(spark: SparkSession, folder: str) -> DataFrame:
    return prof.catalog_summary(_puzzles(spark, folder))


# Snapshot ------------------------------------------------------------------

def snapshot_themes(spark: SparkSession, folder: str) -> DataFrame:
    return prof.vocabulary(_puzzles(spark, folder), "themes")


def snapshot_openings(spark: SparkSession, folder: str) -> DataFrame:
    return prof.vocabulary(_puzzles(spark, folder), "opening_tags")


def snapshot_rating_bounds(spark: SparkSession, folder: str) -> DataFrame:
    return prof.rating_bounds(_puzzles(spark, folder))


def snapshot_puzzle_count(spark: SparkSession, folder: str) -> DataFrame:
    return prof.puzzle_count(_puzzles(spark, folder))


def lowest_rated_extract(spark: SparkSession, folder: str, n: int = EXTRACT_SIZE) -> DataFrame:
    return prof.lowest_rated(_puzzles(spark, folder), n)


def extract_theme_links(spark: SparkSession, folder: str, n: int = EXTRACT_SIZE) -> DataFrame:
    """Theme links rebuilt from the extract's own rows."""
    return cat.puzzle_tags(lowest_rated_extract(spark, folder, n), *THEMES)


def extract_opening_links(spark: SparkSession, folder: str, n: int = EXTRACT_SIZE) -> DataFrame:
    return cat.puzzle_tags(lowest_rated_extract(spark, folder, n), *OPENINGS)


def snapshot_tables(spark: SparkSession, folder: str, n: int = EXTRACT_SIZE) -> dict[str, DataFrame]:
    """The seven snapshot tables by name, each defined by its own query."""
    puzzles = _puzzles(spark, folder)
    extract = prof.lowest_rated(puzzles, n)
    return {
        "state_themes": prof.vocabulary(puzzles, "themes"),
        "state_openings": prof.vocabulary(puzzles, "opening_tags"),
        "state_rating_bounds": prof.rating_bounds(puzzles),
        "state_puzzle_count": prof.puzzle_count(puzzles),
        "extract_puzzles": extract,
        "extract_theme_links": cat.puzzle_tags(extract, *THEMES),
        "extract_opening_links": cat.puzzle_tags(extract, *OPENINGS),
    }


def snapshot_refresh(spark: SparkSession, folder: str, store_root: str | None = None,
                     n: int = EXTRACT_SIZE) -> DataFrame:
    """Write the seven snapshot tables as one new version and publish it;
    returns the rows written per table.  The extract's order (rating, then
    id) is total, so its link tables, rebuilt from the same query, always
    describe exactly the extracted puzzles."""
    store = VersionedStore(spark, store_root or new_run_dir(spark, "snapshot"))
    snap = snapshot_tables(spark, folder, n)
    store.publish(snap, note="snapshot refresh")
    return store.published_counts().select("table_name", F.col("rows").cast("bigint"))
