"""The packed feed, and the catalogue through time."""

import datetime as dt

from pyspark.sql import functions as F

from fianchetto.operators import history
from fianchetto.plans import load
from fianchetto.sources import packed_feed, tables
from tests.compare import spark_rows
from tests.conftest import data_dir


def test_packing_in_runs_gives_the_same_feed(spark, scratch):
    feed = tables.feed(spark, data_dir("odd"))
    store = packed_feed.packed_store(spark, f"{scratch}/packed")
    part = F.pmod(F.xxhash64("source_file"), F.lit(9))
    # Later runs see all files landed so far, in no order of their numbers; the
    # eighth run also merges the parts before it.
    seen = 0
    for run in range(9):
        assert packed_feed.pack_new_files(store, feed.where(part <= run))
        seen += packed_feed.records_of_last_run(store).count()
        assert store.read("records").count() == seen
    assert not packed_feed.pack_new_files(store, feed)
    assert spark_rows(store.read("records")) == spark_rows(feed.distinct())
    assert spark_rows(packed_feed.landing_days(store)) == spark_rows(load.feed_pack(spark, data_dir("odd")))


def test_a_scan_goes_on_with_the_files_that_are_new(spark, scratch):
    feed = tables.feed(spark, data_dir("sf0.001"))
    folder, late = f"{scratch}/landing", F.col("source_file").contains("late")
    feed.where(~late).write.parquet(f"{folder}/puzzle_feed.parquet")
    first = load.feed_scan_from_seq(spark, folder, packed_root=f"{scratch}/packed").collect()
    feed.where(late).write.mode("append").parquet(f"{folder}/puzzle_feed.parquet")
    second = load.feed_scan_from_seq(spark, folder, packed_root=f"{scratch}/packed").collect()
    assert {r["seq"] for r in second} == {r["seq"] for r in feed.where(late).collect()} and second
    assert len(first) + len(second) == load.feed_scan_from_seq(spark, folder).count()
    assert load.feed_scan_from_seq(spark, folder, packed_root=f"{scratch}/packed").isEmpty()


def test_periods_do_not_depend_on_the_block_length(spark):
    day = [dt.datetime(2026, 1, d, tzinfo=dt.timezone.utc) for d in range(1, 9)]
    landed = [(1, "a", day[0]), (2, "a", day[4]), (3, "a", day[2]), (4, "a", day[2]), (7, "a", day[6]), (5, "b", day[1])]
    landings = spark.createDataFrame(landed, "seq bigint, puzzle_id string, landed_at timestamp")
    for length in (1, 2, 100):
        rows = history.current_periods(landings, length).select("seq", F.dayofmonth("valid_from"), F.dayofmonth("valid_to"))
        assert spark_rows(rows) == [(1, 1, 3), (4, 3, 7), (5, 2, None), (7, 7, None)]
