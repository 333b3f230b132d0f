"""Reference SQL (DuckDB dialect) stating what some jobs return, over the input tables
registered as views under their names. Used as an independent check of the Spark jobs."""

from __future__ import annotations

import os

_DIR = os.path.dirname(__file__)


def reference_sql(name: str) -> str:
    with open(os.path.join(_DIR, f"{name}.sql"), encoding="utf-8") as f:
        return f.read()


def available() -> list[str]:
    return sorted(n[:-4] for n in os.listdir(_DIR) if n.endswith(".sql"))
