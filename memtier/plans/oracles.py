"""DuckDB SQL stating what some queries return, kept as .sql files beside the plans.

The SQL runs over views named after the tables. It is an independent check
of the Spark plans, used by the tests.
"""

from __future__ import annotations

from importlib import resources


def oracle_queries() -> dict[str, str]:
    folder = resources.files("memtier.plans") / "sql"
    out = {}
    for item in sorted(folder.iterdir(), key=lambda p: p.name):
        if item.name.endswith(".sql"):
            out[item.name[: -len(".sql")]] = item.read_text()
    return out
