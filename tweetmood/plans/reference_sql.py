"""Reference SQL (DuckDB dialect) stating what some queries return.

Each ``sql/<query>.sql`` file computes the same rows as the query of that
name, over the input tables registered as views under their own names.  The
files exist to check the Spark jobs against an independent formulation;
queries that train models or estimate have none.
"""

from __future__ import annotations

from importlib import resources


def reference_sql() -> dict[str, str]:
    folder = resources.files("tweetmood.plans").joinpath("sql")
    return {
        entry.name[: -len(".sql")]: entry.read_text(encoding="utf-8")
        for entry in sorted(folder.iterdir(), key=lambda e: e.name)
        if entry.name.endswith(".sql")
    }
