"""Reference SQL for queries whose result can be stated in plain SQL.

Each ``sql/<query>.sql`` computes the same result as the job of that name over
views named after the stored tables (written for DuckDB).  Tests run both and
compare, which checks the Spark plans against an independent formulation.
"""

from __future__ import annotations

from importlib import resources


def available() -> list[str]:
    files = resources.files("roomsense.plans").joinpath("sql")
    return sorted(p.name[:-4] for p in files.iterdir() if p.name.endswith(".sql"))


def reference_sql(name: str) -> str:
    return resources.files("roomsense.plans").joinpath("sql", f"{name}.sql").read_text()
