"""Reference SQL for the queries, written independently for DuckDB.

Each ``sql/<name>.sql`` states what query ``name`` returns over the tables
registered as views under their own names. The files serve as a second,
independent statement of each query's result for tests.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def reference_sql(name: str) -> str:
    """The reference SQL text of query ``name``."""
    return (SQL_DIR / f"{name}.sql").read_text(encoding="utf-8")


def reference_names() -> list[str]:
    """Names of all queries that have reference SQL."""
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))
