"""Reference SQL, one ``.sql`` file per query in ``plans/sql``, for checking the jobs with DuckDB.

Each file reads the raw input tables by name and computes what its job returns,
independently of the Spark code.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def reference_sql() -> dict[str, str]:
    """Query name -> SQL text, for every ``plans/sql/NAME.sql``."""
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql")) if not p.stem.startswith("_")}
