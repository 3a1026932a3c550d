"""Reference SQL for the queries whose result SQL states exactly.

Each query's SQL lives in a ``.sql`` file beside the module that computes it,
named after the query, and runs in DuckDB over views named like the raw
tables.  Tests compare every query with its SQL.
"""

from __future__ import annotations

from importlib import resources

SQL_PACKAGES = ["caremart.plans", "caremart.streaming"]


def oracle_queries() -> dict[str, str]:
    out: dict[str, str] = {}
    for pkg in SQL_PACKAGES:
        for item in resources.files(pkg).iterdir():
            if item.name.endswith(".sql"):
                out[item.name[:-4]] = item.read_text()
    return out
