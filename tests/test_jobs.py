"""Jobs without a fixed SQL statement: approximate answers within their
allowed error, published versions, idempotent merges and the export."""

import glob
import os
import shutil

import pytest
from pyspark.sql import functions as F
from fianchetto.operators import requests as request_ops
from fianchetto.operators import sheets
from fianchetto.plans import catalog, load, requests, select
from fianchetto.plans.sql import statement
from fianchetto.sources import tables
from fianchetto.sources.store import VersionedStore
from tests.compare import duck_rows, spark_rows
from tests.conftest import data_dir, duck

TOKENS = "list_filter(regexp_split_to_array(coalesce(%s, ''), '[\\t-\\r\\x{85}\\pZ]+'), lambda tok: tok <> '')"


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_quantiles_rank_error(spark, folder):
    path = data_dir(folder)
    got = catalog.approx_rating_quantiles(spark, path).collect()
    ratings = {}
    for t, r in duck(path).execute(f"""
            SELECT t, rating FROM (SELECT DISTINCT puzzle_id, unnest({TOKENS % 'themes'}) AS t, rating
            FROM stored_puzzles WHERE rating IS NOT NULL)""").fetchall():
        ratings.setdefault(t, []).append(r)
    assert {r["theme"] for r in got} == set(ratings)
    for row in got:
        values = ratings[row["theme"]]
        n, q, v = len(values), row["quantile"], row["rating"]
        assert v in values
        assert sum(x < v for x in values) <= (q + 0.01) * n
        assert sum(x <= v for x in values) >= (q - 0.01) * n


def test_tag_case_conflicts_brute_force(spark):
    path = data_dir("odd")
    con = duck(path)
    spellings = [r[0] for r in con.execute(f"""
        SELECT DISTINCT s FROM (SELECT unnest(list_concat({TOKENS % 'themes'}, {TOKENS % 'opening_tags'})) AS s
        FROM stored_puzzles UNION ALL SELECT theme FROM requests UNION ALL SELECT opening FROM requests)
        WHERE s IS NOT NULL AND s <> ''""").fetchall()]
    groups = {}
    for s in spellings:
        groups.setdefault(s.lower(), set()).add(s)
    want = {k: sorted(v) for k, v in groups.items() if len(v) > 1}
    got = {r["folded"]: r["spellings"] for r in catalog.tag_case_conflicts(spark, path).collect()}
    assert got == want


def test_snapshot_refresh_publishes_all_tables_as_one_version(spark, scratch):
    path = data_dir("sf0.001")
    counts = {r[0]: r[1] for r in catalog.snapshot_refresh(spark, path, store_root=scratch).collect()}
    expected = {name: df.count() for name, df in catalog.snapshot_tables(spark, path).items()}
    assert counts == expected
    catalog.snapshot_refresh(spark, path, store_root=scratch)
    store = VersionedStore(spark, scratch)
    assert store.latest_version() == 2
    assert spark_rows(store.read("state_themes")) == spark_rows(catalog.snapshot_themes(spark, path))


def test_merging_the_feed_twice_changes_nothing(spark):
    path = data_dir("sf0.001")
    once = load.ingested(spark, path)
    twice = load.merge_batch(once, tables.feed(spark, path))
    for name in load.CATALOG_TABLES:
        assert spark_rows(twice[name]) == spark_rows(once[name])


def test_batch_load_publishes_puzzles_links_and_rejects(spark, scratch):
    path = data_dir("sf0.001")
    store = load.batch_load(spark, path, store_root=scratch)
    assert {r[0] for r in store.published_counts().collect()} == set(load.CATALOG_TABLES)
    assert spark_rows(store.read("rejects")) == spark_rows(load.feed_rejects(spark, path))


def test_a_stopped_load_resumes_and_equals_one_load(spark, scratch, monkeypatch):
    path, publish = data_dir("sf0.001"), VersionedStore.publish

    def stop_before_second_save(self, *args, **kwargs):
        if self.root.endswith("/progress") and self.latest_version() == 1:
            raise InterruptedError
        return publish(self, *args, **kwargs)

    monkeypatch.setattr(VersionedStore, "publish", stop_before_second_save)
    with pytest.raises(InterruptedError):
        load.feed_load_resumable(spark, path, scratch)
    monkeypatch.setattr(VersionedStore, "publish", publish)
    report = spark_rows(load.feed_load_resumable(spark, path, scratch))
    assert report == duck_rows(duck(path), statement("feed_load_resumable"))
    store, whole = tables.catalog_store(spark, f"{scratch}/catalog"), load.ingested(spark, path)
    for name in load.CATALOG_TABLES:
        assert spark_rows(store.read(name)) == spark_rows(whole[name])
    assert VersionedStore(spark, f"{scratch}/progress").read("files").isEmpty()


def test_migrated_links_are_read_in_place_of_the_old_ones(spark, scratch):
    path = data_dir("sf0.001")
    once = spark_rows(catalog.links_migrate(spark, path, scratch))
    assert spark_rows(catalog.links_migrate(spark, path, scratch)) == once
    repaired = {"missing", "null_rating", "stale_rating"}
    assert repaired <= {r["status"] for r in catalog.links_audit_themes(spark, path).collect()}
    assert not repaired & {r["status"] for r in catalog.links_audit_themes(spark, path, scratch).collect()}
    found = select.filter_theme_by_links(spark, path, links_root=scratch)
    assert any(scratch in name for name in found.inputFiles())


def test_export_summary_agrees_with_sheets(spark, scratch):
    path = data_dir("sf0.001")
    summary = {r["request_id"]: r for r in requests.export_worksheets(spark, path, out_dir=scratch).collect()}
    sheet = requests.worksheet_rows(spark, path).groupBy("request_id").agg(
        F.count(F.lit(1)).alias("n"), F.max("page").alias("p")).collect()
    assert len(summary) == tables.requests(spark, path).count()
    for r in sheet:
        assert (summary[r["request_id"]]["puzzles"], summary[r["request_id"]]["pages"]) == (r["n"], r["p"])
    assert {r["source"] for r in summary.values()} <= {"saved", "fresh", "none"}
    written = spark.read.parquet(f"{scratch}/start_squares").select("puzzle_id").distinct().count()
    assert written == spark.read.parquet(f"{scratch}/selection").select("puzzle_id").distinct().count()


def test_a_selection_moves_as_one_row(spark):
    path = data_dir("sf0.001")
    stored = requests.published_selection(spark, path)
    asked = stored.select("request_id").distinct().count()
    assert stored.count() == asked < requests.request_selection(spark, path).count()


def test_equal_requests_share_a_described_selection(spark):
    path = data_dir("sf0.001")
    asked, puzzles = tables.requests(spark, path), tables.stored_puzzles(spark, path)
    twice = asked.unionByName(asked.withColumn("request_id", F.concat("request_id", F.lit("-again"))))
    normalized = request_ops.normalize_requests(twice, puzzles)
    stored = request_ops.request_selection(twice, puzzles, None, True, True).persist()
    takers, lists = request_ops.without_save(stored, spark.createDataFrame([], "request_id string"))
    assert takers.count() >= 2 * lists.count() > 0
    lines = sheets.shared_lines(takers, lists, normalized, puzzles)
    each = sheets.sheet_lines(request_ops.each_pick(stored).drop("tier"), normalized, puzzles)
    assert spark_rows(lines.select(*each.columns)) == spark_rows(each)
    stored.unpersist()


def test_selection_changes_count_each_kind(spark):
    """Made-up selections: one puzzle stays, one gets another rating, one goes, two come."""
    lists = "request_id string, puzzle_id array<string>, rating array<int>"
    before = spark.createDataFrame([("a", ["p", "q", "r"], [1, 2, 3])], lists)
    after = spark.createDataFrame([("a", ["p", "q", "s", "t"], [1, 5, 6, 7]), ("b", ["p"], [1])], lists)
    asked = spark.createDataFrame([("a",), ("b",), ("c",)], "request_id string")
    got = sorted(tuple(row) for row in request_ops.selection_changes(asked, before, after).collect())
    assert got == [("a", 3, 4, 2, 1, 2, 1), ("b", 0, 1, 0, 0, 1, 0), ("c", 0, 0, 0, 0, 0, 0)]


def test_rating_filter_reaches_the_scan(spark):
    from fianchetto.plans import select
    plan = select.filter_theme(spark, data_dir("sf0.001"))._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThanOrEqual(rating,1000)" in plan and "LessThanOrEqual(rating,2000)" in plan


def test_a_batch_writes_what_it_brings_and_parts_stay_few(spark, scratch):
    path = data_dir("sf0.001")
    store, feed = tables.catalog_store(spark, scratch), tables.feed(spark, path)
    for number in range(17):
        load.add_batch(store, path, feed.where(F.col("seq") % 17 == number))
        assert store.last_counts["puzzles"] <= 8 * (feed.count() // 17 + 40)
    assert [part["batches"] for part in store.parts()] == [0, 8, 8, 1]
    whole = load.ingested(spark, path)
    for name in load.CATALOG_TABLES:
        assert spark_rows(store.read(name)) == spark_rows(whole[name])
    load.add_batch(store, path, feed.limit(0))
    assert store.last_counts == dict.fromkeys(load.CATALOG_TABLES, 0)


def test_sheets_use_one_selection_until_its_inputs_change(spark, scratch):
    path = f"{scratch}/catalogue"
    shutil.copytree(data_dir("sf0.001"), path, copy_function=shutil.copyfile)
    os.chmod(path, 0o755)  # the test data may be read-only
    calls = []

    def counted(*args):
        calls.append(args)
        return select_all(*args)

    select_all = request_ops.request_selection
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(request_ops, "request_selection", counted)
        first = spark_rows(requests.worksheet_rows(spark, path))
        assert len(requests.answer_key_rows(spark, path).collect()) == len(first) and len(calls) == 1
        tables.requests(spark, path).limit(5).coalesce(1).write.parquet(f"{scratch}/fewer")
        os.replace(glob.glob(f"{scratch}/fewer/*.parquet")[0], f"{path}/requests.parquet")
        assert {row["request_id"] for row in requests.worksheet_rows(spark, path).collect()} <= {
            row["request_id"] for row in tables.requests(spark, path).collect()} and len(calls) == 2
