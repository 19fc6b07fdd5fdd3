"""DuckDB SQL stating the result of some jobs, over the same tables
registered as views under their names.  Each file is named after the job
whose result it states; the tests compare the two."""

from __future__ import annotations

from importlib import resources


def statement(name: str) -> str:
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()


def names() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql"))


def statements() -> dict[str, str]:
    return {n: statement(n) for n in names()}
