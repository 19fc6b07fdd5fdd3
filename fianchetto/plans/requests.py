"""Jobs over the whole request log: cleaning, selections for every request,
status and demand reports, saved selections and their staleness, and the
worksheet and answer-key tables of every request."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fianchetto.operators import requests as rq
from fianchetto.operators import sheets
from fianchetto.operators.board import start_squares
from fianchetto.operators.fresh_sets import fresh_sets
from fianchetto.plans.output import publish_table
from fianchetto.session import new_run_dir, shared_dir
from fianchetto.sources import tables
from fianchetto.sources.store import VersionedStore


def _load(spark, folder):
    return tables.requests(spark, folder), tables.stored_puzzles(spark, folder)


def request_normalize(spark: SparkSession, folder: str) -> DataFrame:
    requests, puzzles = _load(spark, folder)
    return rq.normalize_requests(requests, puzzles)


def _selections_root(spark: SparkSession, folder: str) -> str:
    """Where the selections for the present requests and puzzles are published."""
    return f"{shared_dir(spark)}/fianchetto/shared-selections/{tables.tables_state(spark, folder, ['requests', 'stored_puzzles'])}"


def _publish_selections(spark: SparkSession, folder: str) -> DataFrame:
    return publish_table(spark, "selections", rq.request_selection(*_load(spark, folder), None, True, True),
                         store_root=_selections_root(spark, folder))


def request_selection(spark: SparkSession, folder: str) -> DataFrame:
    """Every request's selection, written as one table keyed by request."""
    return rq.each_pick(_publish_selections(spark, folder))


def published_selection(spark: SparkSession, folder: str) -> DataFrame:
    """Every request's selection, one row each, as ``request_selection``
    published it for these same requests and puzzles; made now if that has not
    been done."""
    store = VersionedStore(spark, _selections_root(spark, folder))
    return _publish_selections(spark, folder) if store.latest_version() is None else store.read("selections")


def request_selection_by_links(spark: SparkSession, folder: str, links_root: str | None = None) -> DataFrame:
    requests, puzzles = _load(spark, folder)
    return rq.request_selection_by_links(requests, puzzles, tables.theme_links(spark, folder, links_root),
                                         tables.opening_links(spark, folder, links_root))


def request_status(spark: SparkSession, folder: str) -> DataFrame:
    requests, puzzles = _load(spark, folder)
    return rq.request_status(rq.normalize_requests(requests, puzzles), rq.found_by_count(requests, puzzles))


def request_demand_by_tag(spark: SparkSession, folder: str) -> DataFrame:
    requests, puzzles = _load(spark, folder)
    normalized = rq.normalize_requests(requests, puzzles)
    status = rq.request_status(normalized, rq.found_by_count(requests, puzzles))
    return rq.demand_by_tag(normalized, status)


def bucket_occupancy(spark: SparkSession, folder: str) -> DataFrame:
    requests, puzzles = _load(spark, folder)
    return rq.bucket_occupancy(requests, puzzles)


def saved_pick_staleness(spark: SparkSession, folder: str) -> DataFrame:
    requests, puzzles = _load(spark, folder)
    return rq.saved_pick_staleness(requests, tables.saved_picks(spark, folder), puzzles)


def export_selection(spark: SparkSession, folder: str) -> DataFrame:
    requests, puzzles = _load(spark, folder)
    return rq.export_selection(requests, tables.saved_picks(spark, folder), puzzles, published_selection(spark, folder))


def _export_inputs(spark, folder):
    requests, puzzles = _load(spark, folder)
    normalized = rq.normalize_requests(requests, puzzles)
    return requests, puzzles, normalized, export_selection(spark, folder)


def _lines(spark: SparkSession, folder: str) -> DataFrame:
    """What the sheets say about every exported pick. Equal requests without a
    save have equal sheets, which are described once."""
    requests, puzzles = _load(spark, folder)
    normalized = rq.normalize_requests(requests, puzzles)
    saved = rq.saved_selection(requests, tables.saved_picks(spark, folder), puzzles)
    fresh = rq.without_save(published_selection(spark, folder), saved)
    return sheets.sheet_lines(saved, normalized, puzzles).drop("source").unionByName(sheets.shared_lines(*fresh, normalized, puzzles))


def worksheet_rows(spark: SparkSession, folder: str) -> DataFrame:
    """One worksheet table for all requests, written and read back."""
    return publish_table(spark, "worksheet_rows", sheets.worksheet(_lines(spark, folder)))


def answer_key_rows(spark: SparkSession, folder: str) -> DataFrame:
    """One answer-key table for all requests, written and read back."""
    return publish_table(spark, "answer_key_rows", sheets.answer_key(_lines(spark, folder)))


def answer_key_san(spark: SparkSession, folder: str) -> DataFrame:
    """The answer keys with solutions in standard algebraic notation."""
    _, puzzles, normalized, selection = _export_inputs(spark, folder)
    return sheets.answer_key_rows(selection, normalized, puzzles, algebraic=True)


def export_worksheets(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """The whole export job.  The selection is written once, with what the
    sheets say about each pick, and the three tables are derived from the
    written copy, so they agree with each other and no pick moves again;
    drawing the pages is left to a renderer reading these tables.  Returns
    one summary row per request."""
    requests, puzzles, normalized, selection = _export_inputs(spark, folder)
    out = out_dir or new_run_dir(spark, "export")

    def write(table, name):
        table.write.mode("overwrite").option("compression", "zstd").parquet(f"{out}/{name}")

    write(sheets.sheet_lines(selection, normalized, puzzles), "selection")
    chosen = spark.read.parquet(f"{out}/selection")
    write(sheets.worksheet(chosen), "worksheet_rows")
    write(sheets.answer_key(chosen), "answer_key_rows")
    write(start_squares(puzzles.join(chosen.select("puzzle_id").distinct(), "puzzle_id", "left_semi")), "start_squares")
    return sheets.export_summary(requests, spark.read.parquet(f"{out}/worksheet_rows"), chosen)


def puzzle_exposure(spark: SparkSession, folder: str) -> DataFrame:
    """How often every puzzle of the catalogue is handed out."""
    requests, puzzles = _load(spark, folder)
    return rq.puzzle_exposure(requests, puzzles, published_selection(spark, folder))


def request_cover_by_bucket(spark: SparkSession, folder: str) -> DataFrame:
    return rq.uncovered_buckets(*_load(spark, folder))


def request_widening(spark: SparkSession, folder: str) -> DataFrame:
    return rq.widenings(*_load(spark, folder))


def request_fresh_sets(spark: SparkSession, folder: str) -> DataFrame:
    """Selections that give repeated requests new puzzles."""
    return fresh_sets(*_load(spark, folder))
