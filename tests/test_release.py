"""The released catalogue and the jobs that read it."""

from collections import defaultdict

from fianchetto.operators import catalog as cat
from fianchetto.operators.records import normalize_valid
from fianchetto.plans import catalog, load, select
from fianchetto.plans.sql import statement
from fianchetto.sources import tables
from fianchetto.sources.store import VersionedStore
from tests.compare import spark_rows
from tests.conftest import data_dir, duck

FLAT = """SELECT puzzle_id, fen, array_to_string(moves, ' ') AS moves, rating, array_to_string(themes, ' ') AS themes,
                 array_to_string(openings, ' ') AS opening_tags FROM loaded"""


def released(path):
    """A database in which the stored tables are those of the released catalogue."""
    con = duck(path)
    con.execute(f"CREATE TABLE loaded AS {statement('feed_ingest')}")
    con.execute(f"CREATE TABLE flat AS {FLAT}")
    for tag, tags in (("theme", "themes"), ("opening", "openings")):
        con.execute(f"CREATE TABLE {tag}_now AS {statement(f'feed_ingest_{tag}_links')}")
        con.execute(f"""CREATE TABLE {tag}_all AS SELECT k.puzzle_id, k.{tag}, p.rating FROM
                        (SELECT puzzle_id, {tag} FROM {tag}_now UNION SELECT puzzle_id, unnest({tags}) FROM loaded) k LEFT JOIN loaded p USING (puzzle_id)""")
    for view, table in (("stored_puzzles", "flat"), ("stored_theme_links", "theme_all"), ("stored_opening_links", "opening_all")):
        con.execute(f"CREATE OR REPLACE VIEW {view} AS SELECT * FROM {table}")
    return con


def test_a_loaded_and_migrated_catalogue_is_filtered_and_sampled(spark, scratch):
    path, links = data_dir("sf0.001"), f"{scratch}/links"
    load.add_batch(tables.catalog_store(spark, scratch), path, tables.feed(spark, path))
    catalog.links_migrate(spark, scratch, links)
    flat = cat.to_flat_form(load.ingested(spark, path)["puzzles"])
    assert spark_rows(tables.stored_puzzles(spark, scratch)) == spark_rows(flat)
    own = spark_rows(select.filter_theme(spark, scratch).select("puzzle_id"))
    assert own and set(own) <= set(spark_rows(select.filter_theme_by_links(spark, scratch, links_root=links).select("puzzle_id")))
    assert select.stratified_sample(spark, scratch).count() == 20


def test_links_are_refreshed_as_by_three_steps(spark):
    path = data_dir("odd")
    state, feed = load.initial_catalog(spark, path), tables.feed(spark, path)
    loaded = load.merge_batch(state, feed)
    flat = cat.to_flat_form(loaded["puzzles"])
    for name, tokens, text, tag in (("theme_links", "themes", "themes", "theme"), ("opening_links", "openings", "opening_tags", "opening")):
        steps = cat.backfill_link_ratings(cat.backfill_links(loaded[name], flat, text, tag), flat, tag)
        assert spark_rows(cat.refreshed_links(state[name], normalize_valid(feed), loaded["puzzles"], tokens, tag)) == spark_rows(steps)


def test_publishing_leaves_a_kept_table_in_storage(spark, scratch):
    kept = spark.range(10).persist()
    VersionedStore(spark, scratch).publish({"numbers": kept}, {"numbers": ["id"]})
    assert kept.storageLevel.useMemory
    kept.unpersist()


def selections(con):
    found = defaultdict(dict)
    for request, _, puzzle, rating, _ in con.execute(statement("request_selection")).fetchall():
        found[request][puzzle] = rating
    return found
