"""Table-level jobs: each reads stored tables from a folder and returns its result DataFrame.

``sql/`` holds, for many jobs, a DuckDB statement of the same result over the same tables
(registered as views under their names). The tests run both and compare them.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def reference_sql(name: str) -> str:
    """The DuckDB statement stating what job ``name`` returns."""
    return (SQL_DIR / f"{name}.sql").read_text()


def reference_sql_names() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))
