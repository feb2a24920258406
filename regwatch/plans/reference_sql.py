"""Reference SQL of the reports, for checking the Spark plans against DuckDB.

Each report has a ``sql/<name>.sql`` file that reads the raw tables by name
(``register_rows``, ``uploads``, ``units``, ``trend_rows``, ``sheet_rows``) and
may refer to the shared relations ``clean_register``, ``snapshots``,
``snapshot_register``, ``current_register``, ``trend_clean`` and the
other shared relations listed in ``SHARED``. ``reference_sql(name)`` returns one self-contained statement
with the shared relations it uses defined as common table expressions.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path

SQL_DIR = Path(__file__).parent / "sql"

# Shared relations, in dependency order.
SHARED = (
    "clean_records",
    "clean_register",
    "register_checks",
    "snapshots",
    "snapshot_register",
    "current_register",
    "trend_clean",
    "trend_from_snapshots",
    "workbook_register_ingest",
)


@cache
def _text(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text().strip().rstrip(";")


def _uses(sql: str, name: str) -> bool:
    return re.search(rf"\b{name}\b", sql) is not None


def available() -> list[str]:
    """Names of the reports that have reference SQL."""
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))


def reference_sql(name: str) -> str:
    """One DuckDB statement computing report ``name`` from the raw tables."""
    body = _text(name)
    needed: list[str] = []
    pending = [body]
    while pending:
        sql = pending.pop()
        for shared in SHARED:
            if shared != name and shared not in needed and _uses(sql, shared):
                needed.append(shared)
                pending.append(_text(shared))
    if not needed:
        return body
    ordered = [s for s in SHARED if s in needed]
    ctes = ",\n".join(f"{s} AS (\n{_text(s)}\n)" for s in ordered)
    return f"WITH {ctes}\nSELECT * FROM (\n{body}\n) AS report"
