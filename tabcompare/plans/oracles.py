"""Reference SQL for the jobs whose result SQL can state exactly.

Each ``sql/<job>.sql`` file is DuckDB SQL over the same tables registered as
views under their names; the tests compare the Spark job with it. A file that
starts with ``-- @with a.sql b.sql`` builds on shared common table
expressions in ``sql/shared/``, which are placed in front of it as one
``WITH`` clause.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def _expand(text: str) -> str:
    first, _, rest = text.partition("\n")
    if not first.startswith("-- @with "):
        return text
    parts = [(SQL_DIR / name).read_text().strip() for name in first[len("-- @with "):].split()]
    body = rest.lstrip()
    joiner = "" if body.startswith(",") else "\n"
    return "WITH " + ",\n".join(parts) + joiner + body


def oracle_queries() -> dict[str, str]:
    """Job name → DuckDB SQL for every job that has reference SQL."""
    return {p.stem: _expand(p.read_text()) for p in sorted(SQL_DIR.glob("*.sql"))}
