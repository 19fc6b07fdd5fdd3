"""Stream jobs give the batch results, across stops, replays and late files."""

import pytest
from pyspark.sql import functions as F

from fianchetto.operators import requests as rq
from fianchetto.plans import load
from fianchetto.sources import tables
from fianchetto.streaming import feed_reports, ingest, tag_counts
from fianchetto.streaming import requests as request_stream
from fianchetto.streaming import sql as stream_sql
from tests.compare import diff, duck_rows, norm_rows, spark_rows
from tests.conftest import data_dir, duck

FOLDER = "sf0.001"


def land(spark, folder, out, files=6):
    """Land the feed as several files: on-time files first, late files last."""
    feed = tables.feed(spark, folder)
    late = F.col("source_file").endswith("-late.parquet")
    feed.where(~late).repartition(files, "source_file").write.parquet(f"{out}/landing")
    feed.where(late).repartition(2, "source_file").write.mode("append").parquet(f"{out}/landing")
    return f"{out}/landing"


class Stop(Exception):
    pass


def test_stream_ingest_survives_a_stop_between_write_and_progress(spark, scratch):
    folder = data_dir(FOLDER)
    landing = land(spark, folder, scratch)
    published = []

    def fail_after_second(batch_id, version):
        published.append(batch_id)
        if len(published) == 2:
            raise Stop("stopped after writing batch, before recording progress")

    with pytest.raises(Exception):
        ingest.stream_ingest(spark, landing, folder, f"{scratch}/catalog", f"{scratch}/ckpt",
                             max_files_per_trigger=2, on_published=fail_after_second)
    store = ingest.stream_ingest(spark, landing, folder, f"{scratch}/catalog", f"{scratch}/ckpt",
                                 max_files_per_trigger=2)
    streamed = spark_rows(ingest.streamed_puzzles(store))
    batch = load.ingested(spark, folder)
    assert streamed == spark_rows(batch["puzzles"])
    for name, tag in (("theme_links", "theme"), ("opening_links", "opening")):
        got = spark_rows(store.read(name).select("puzzle_id", tag, "rating"))
        assert got == spark_rows(batch[name].select("puzzle_id", tag, "rating"))
    assert spark_rows(store.read("rejects")) == spark_rows(batch["rejects"])


def test_stream_ingest_is_order_free(spark, scratch):
    """Late files landing first, or the whole feed in one batch, give the
    same catalogue."""
    folder = data_dir(FOLDER)
    feed = tables.feed(spark, folder)
    late = F.col("source_file").endswith("-late.parquet")
    feed.where(late).write.parquet(f"{scratch}/landing")
    feed.where(~late).write.mode("append").parquet(f"{scratch}/landing")
    store = ingest.stream_ingest(spark, f"{scratch}/landing", folder, f"{scratch}/catalog", f"{scratch}/ckpt",
                                 max_files_per_trigger=1)
    assert spark_rows(ingest.streamed_puzzles(store)) == spark_rows(load.ingested(spark, folder)["puzzles"])


def test_stream_dedup_passes_each_seq_once_across_restart(spark, scratch):
    folder = data_dir(FOLDER)
    landing = land(spark, folder, scratch)
    feed_reports.stream_dedup(spark, landing, f"{scratch}/out", f"{scratch}/ckpt", max_files_per_trigger=3)
    tables.feed(spark, folder).limit(50).write.mode("append").parquet(landing)
    out = feed_reports.stream_dedup(spark, landing, f"{scratch}/out", f"{scratch}/ckpt")
    assert out.count() == out.select("seq").distinct().count()
    assert spark_rows(out) == spark_rows(tables.feed(spark, folder).dropDuplicates(["seq"]))


@pytest.mark.parametrize("name", ["feed_stream_tag_counts", "feed_stream_arrivals_hourly"])
def test_stream_reports_survive_a_stop_between_write_and_progress(spark, scratch, name):
    """A stopped and restarted stream gives what the statement says of the
    whole feed, though Spark runs the batch it was stopped in again."""
    folder = data_dir(FOLDER)
    landing = land(spark, folder, scratch)
    run = tag_counts.stream_theme_counts if name == "feed_stream_tag_counts" else feed_reports.stream_arrivals
    written = []

    def fail_after_second(batch_id):
        written.append(batch_id)
        if len(written) == 2:
            raise Stop("stopped after writing batch, before recording progress")

    args = spark, landing, f"{scratch}/store", f"{scratch}/ckpt", 2, fail_after_second
    with pytest.raises(Exception):
        run(*args)
    result = run(*args)
    assert written[:3] == [0, 1, 1]
    got = spark_rows(result if name == "feed_stream_tag_counts" else feed_reports.arrivals_report(result))
    want = duck_rows(duck(folder), stream_sql.statement(name))
    assert got == want, diff(got, want)


def test_request_stream_equals_batch_selection(spark, scratch):
    folder = data_dir(FOLDER)
    puzzles = tables.stored_puzzles(spark, folder)
    reqs = tables.requests(spark, folder)
    reqs.repartition(5, "request_id").write.parquet(f"{scratch}/requests")
    got = request_stream.stream_request_selection(spark, f"{scratch}/requests", puzzles, f"{scratch}/out",
                                                  f"{scratch}/ckpt", max_files_per_trigger=2)
    assert norm_rows(got.collect()) == spark_rows(rq.request_selection(reqs, puzzles))


def test_theme_counts_match_statement_after_more_files(spark, scratch):
    folder = data_dir(FOLDER)
    landing = land(spark, folder, scratch)
    extra = tables.feed(spark, folder).where(F.col("source_file").endswith("-late.parquet"))
    tag_counts.stream_theme_counts(spark, landing, f"{scratch}/store", f"{scratch}/ckpt", max_files_per_trigger=2)
    extra.write.mode("append").parquet(landing)
    got = spark_rows(tag_counts.stream_theme_counts(spark, landing, f"{scratch}/store", f"{scratch}/ckpt"))
    want = duck_rows(duck(folder), stream_sql.statement("feed_stream_tag_counts"))
    assert got == want, diff(got, want)


def test_stream_dedup_matches_statement(spark, scratch):
    folder = data_dir(FOLDER)
    landing = land(spark, folder, scratch)
    out = feed_reports.stream_dedup(spark, landing, f"{scratch}/out", f"{scratch}/ckpt", max_files_per_trigger=3)
    got = spark_rows(out)
    want = duck_rows(duck(folder), stream_sql.statement("feed_stream_dedup"))
    assert got == want, diff(got, want)
