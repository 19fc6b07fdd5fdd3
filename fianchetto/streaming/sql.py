"""DuckDB SQL stating the final result of some stream jobs."""

from __future__ import annotations

from importlib import resources


def statement(name: str) -> str:
    return resources.files("fianchetto.streaming").joinpath(f"{name}.sql").read_text()


# Streams whose final result is, by design, that of a batch job.
SAME_AS_BATCH = {"feed_stream_ingest": "feed_ingest", "request_stream_selection": "request_selection"}


def statements() -> dict[str, str]:
    from fianchetto.plans import sql as plan_sql
    files = resources.files("fianchetto.streaming").iterdir()
    own = {p.name[:-4]: p.read_text() for p in files if p.name.endswith(".sql")}
    return {**own, **{name: plan_sql.statement(batch) for name, batch in SAME_AS_BATCH.items()}}
