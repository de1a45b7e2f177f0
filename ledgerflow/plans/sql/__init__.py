"""Reference SQL (DuckDB dialect) stating what some queries return, used to test them.

Each file is named after the query it restates and runs over views named
like the tables.
"""

from __future__ import annotations

import os

HERE = os.path.dirname(os.path.abspath(__file__))


def names() -> list[str]:
    return sorted(f[:-4] for f in os.listdir(HERE) if f.endswith(".sql"))


def reference_sql(name: str) -> str:
    with open(os.path.join(HERE, f"{name}.sql"), encoding="utf-8") as fh:
        return fh.read()
