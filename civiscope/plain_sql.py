"""Reference SQL queries for cross-checking job results on a single machine with DuckDB.

Each query is a ``.sql`` file named after its job and stored next to the job's code. Queries favour
clarity over scale. Files whose name starts with an underscore are shared views, which queries
reference by that name.
"""

import re
from functools import cache
from pathlib import Path


@cache
def _read_sql_files() -> dict[str, str]:
    paths = sorted(Path(__file__).parent.rglob("*.sql"))
    return {path.stem: path.read_text("utf-8") for path in paths}


def _resolve_view_dependencies(sql: str) -> list[str]:
    """Return the views that ``sql`` depends on, directly or transitively, in topological order."""
    direct_deps = [
        name for name in re.findall(r"\b_\w+", sql) if name in _read_sql_files()
    ]
    nested_deps = [
        [*_resolve_view_dependencies(_read_sql_files()[name]), name]
        for name in direct_deps
    ]
    return list(dict.fromkeys(name for names in nested_deps for name in names))


def inline_views(sql: str) -> str:
    """Return the statement with the shared views it uses inlined as CTEs."""
    ctes = [
        f"{name} AS (\n{_read_sql_files()[name]})"
        for name in _resolve_view_dependencies(sql)
    ]
    return f"WITH {', '.join(ctes)}\nSELECT * FROM (\n{sql})" if ctes else sql


def load_statements() -> dict[str, str]:
    """Map each job name to a self-contained query whose table names match the data folder."""
    return {
        name: inline_views(sql)
        for name, sql in _read_sql_files().items()
        if not name.startswith("_")
    }
