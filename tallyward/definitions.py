"""Reference SQL definitions of each job's expected output.

Each job package has a ``sql`` directory with one DuckDB query per job, which reads the input tables
as views. The queries favour clarity over performance, and the tests compare each job's output with
its reference query. ``${name}`` in a query expands to the contents of ``name.sql`` in parentheses.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path

_INCLUDE_PATTERN = re.compile(r"\$\{(\w+)\}")


def load_sql_definition(name: str) -> str:
    """Load the named query and recursively expand its includes."""
    sql = _find_sql_files()[name].read_text(encoding="utf-8")
    return _INCLUDE_PATTERN.sub(
        lambda match: f"(\n{load_sql_definition(match[1])})", sql
    )


def list_definition_names() -> set[str]:
    """Return the names of all queries, including those used as includes."""
    return set(_find_sql_files())


@cache
def _find_sql_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}
