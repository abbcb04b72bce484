"""Reference SQL (DuckDB dialect) for the queries whose result SQL can state.

Each ``sql/<query>.sql`` file is one query over views named like the input
tables. A first line ``-- uses: <views>`` prepends the shared view files
from ``sql/views`` (the first opens a WITH list, the others extend it);
such a query continues it with ``, name AS (...)`` or a final SELECT.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")
VIEW_DIR = SQL_DIR / "views"


def _compose(name: str) -> str:
    body = (SQL_DIR / f"{name}.sql").read_text()
    first = body.splitlines()[0] if body else ""
    if first.startswith("-- uses:"):
        views = [v.strip() for v in first.split(":", 1)[1].split(",")]
        prelude = "\n".join((VIEW_DIR / f"{v}.sql").read_text() for v in views)
        body = prelude + "\n" + "\n".join(body.splitlines()[1:])
    return body


def reference_sql() -> dict[str, str]:
    return {p.stem: _compose(p.stem) for p in sorted(SQL_DIR.glob("*.sql"))}
