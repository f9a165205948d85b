"""Reference SQL for the jobs whose results plain SQL can state.

Each ``<job>.sql`` file computes the same rows as the job of that name, over
views named after the tables. The tests run them in DuckDB and compare.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    return resources.files(__name__).joinpath(f"{name}.sql").read_text()


def available() -> list[str]:
    return sorted(
        p.name[: -len(".sql")]
        for p in resources.files(__name__).iterdir()
        if p.name.endswith(".sql")
    )
