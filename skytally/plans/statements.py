"""Reference SQL statements that define each job's expected output independently of the Spark code."""

from __future__ import annotations

import re
from importlib import resources

_SQL_DIR = resources.files("skytally.plans") / "sql"


def statement(name: str) -> str:
    """Load the named DuckDB statement and expand its includes."""
    return expand_sql_includes((_SQL_DIR / f"{name}.sql").read_text(encoding="utf-8"))


def expand_sql_includes(sql: str) -> str:
    """Replace each `{{NAME}}` placeholder with the named statement as a subquery."""
    return re.sub(r"\{\{([\w/]+)\}\}", lambda match: f"(\n{statement(match[1])})", sql)


def list_statement_names() -> list[str]:
    """Return the sorted names of the job-level statements, excluding the shared fragments in `parts/`."""
    return sorted(
        entry.name.removesuffix(".sql")
        for entry in _SQL_DIR.iterdir()
        if entry.name.endswith(".sql")
    )
