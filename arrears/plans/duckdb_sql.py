"""DuckDB statements that state what some queries return.

Each ``sql/<query>.sql`` file is the final SELECT of one query; it runs after
the shared CTEs of ``sql/_warehouse.sql`` (the warehouse and the 2024-12-31
snapshot written as plain SQL). The tests run them over the same feeds,
registered as views under their feed names, and compare with the Spark jobs.
"""

from __future__ import annotations

from importlib import resources

PREFIX = "_warehouse.sql"


def _read(name: str) -> str:
    return resources.files("arrears.plans").joinpath("sql", name).read_text(encoding="utf-8")


def available() -> list[str]:
    folder = resources.files("arrears.plans").joinpath("sql")
    return sorted(p.name[:-4] for p in folder.iterdir()
                  if p.name.endswith(".sql") and not p.name.startswith("_"))


def statement(name: str) -> str:
    """The complete statement for one query."""
    return _read(PREFIX) + "\n" + _read(f"{name}.sql")
