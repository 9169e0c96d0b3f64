"""Reference implementations of the queries in plain DuckDB SQL.

Each query's reference SQL is in a ``.sql`` file of the same name next to its code. The SQL favours
clarity over performance, and the tests compare its results with Spark's. Files named
``_<view>.sql`` define views shared by several queries.
"""

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}


def load_specifications() -> dict[str, str]:
    """Return all reference SQL statements, keyed by query name."""
    names = sorted(name for name in _SQL_FILES if not name.startswith("_"))
    return {name: prepend_shared_views(read_sql_file(name)) for name in names}


def read_sql_file(name: str) -> str:
    """Return the contents of a SQL file, without the shared views that it references."""
    return _SQL_FILES[name].read_text(encoding="utf-8")


def prepend_shared_views(sql: str) -> str:
    """Make SQL self-contained by prepending the shared views that it references as CTEs."""
    views: dict[str, str] = {}

    def collect_referenced_views(query: str) -> None:
        for name in re.findall(r"\b(?:FROM|JOIN) (\w+)", query):
            if name not in views and f"_{name}" in _SQL_FILES:
                definition = read_sql_file(f"_{name}")
                collect_referenced_views(definition)
                views[name] = definition

    collect_referenced_views(sql)
    if not views:
        return sql
    ctes = ",\n".join(f"{name} AS (\n{view_sql})" for name, view_sql in views.items())
    return f"WITH {ctes}\nSELECT * FROM (\n{sql}\n)"
