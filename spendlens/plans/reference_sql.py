"""Reference SQL of the jobs, one file per job in ``sql/``, for checking results in DuckDB.

Each file is a query over views named like the stored tables, with the same defaults as the
job of the same name. ``{landed_records}`` stands for the common table expressions in
``sql/shared/landed_records.sql``, which decode the landed pages.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")
SHARED = "landed_records"


def reference_sql(name: str) -> str:
    text = (SQL_DIR / f"{name}.sql").read_text()
    return text.replace(f"{{{SHARED}}}", (SQL_DIR / "shared" / f"{SHARED}.sql").read_text())


def available() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))
