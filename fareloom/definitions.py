"""Reference DuckDB queries over the raw tables that define each job's expected output for the tests.

The queries live in a `sql` directory next to the code they describe. They favour clarity over scalability, and no job
runs them. A query can reference another by name, like a table. `{name}` inlines the other query's SQL instead, so its
table references resolve against the tables in scope at that point.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path

_TABLE_REFERENCE_PATTERN = re.compile(r"\b(?:from|join)\s+(\w+)")
_INCLUDE_PATTERN = re.compile(r"\{([a-z_]+)\}")


def render_definition(name: str) -> str:
    """Render the named query with its dependencies as CTEs."""
    ctes: dict[str, str] = {}

    def add_cte(table: str) -> None:
        for dependency in _TABLE_REFERENCE_PATTERN.findall(_load_sql(table)):
            if dependency in _find_sql_files() and dependency not in ctes:
                add_cte(dependency)
        ctes[table] = f"{table} as (\n{_load_sql(table)}\n)"

    add_cte(name)
    return "with " + ",\n".join(ctes.values()) + f"\nselect * from {name}"


def is_defined(name: str) -> bool:
    """Return whether a reference query with this name exists."""
    return name in _find_sql_files()


@cache
def _find_sql_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


@cache
def _load_sql(name: str) -> str:
    return _INCLUDE_PATTERN.sub(
        lambda match: _load_sql(match[1]),
        _find_sql_files()[name].read_text(encoding="utf-8").strip(),
    )
