"""Reference SQL definitions of the queries, in the DuckDB dialect.

Each definition is stored in the `sql` directory next to its query and is written independently of
the Spark code, so tests can compare the two. A `${name}` placeholder expands to another definition.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path


@cache
def _find_sql_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}


def has_sql_definition(name: str) -> bool:
    """Return whether the named query has a reference SQL definition."""
    return name in _find_sql_files()


def load_sql_definition(name: str) -> str:
    """Load the named SQL with placeholders expanded. It expects views named after the tables."""
    sql = _find_sql_files()[name].read_text(encoding="utf-8")
    return re.sub(
        r"\$\{(\w+)\}", lambda match: f"(\n{load_sql_definition(match[1])})", sql
    )
