"""Reference SQL definitions of the queries, in the DuckDB dialect, used to validate results on small datasets.

Each query function's SQL file is named after the function and stored in the `sql` directory next to its module.
It refers to input tables by name. A `$name` placeholder expands to the statement in the package's `name.sql`.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable
from pathlib import Path
from string import Template

_SQL_PATHS = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def has_sql_definition(query: Callable) -> bool:
    """Return whether the query has a reference SQL definition. Approximate queries and ML models have none."""
    return _get_sql_path(query).exists()


def get_sql_definition(query: Callable) -> str:
    """Return the reference SQL for a query function, with placeholders expanded."""
    return expand_sql_references(_get_sql_path(query).read_text(encoding="utf-8"))


def expand_sql_references(sql: str) -> str:
    """Recursively expand each `$name` placeholder into a subquery."""
    template = Template(sql)
    subqueries = {
        name: expand_sql_references(_SQL_PATHS[name].read_text(encoding="utf-8"))
        for name in template.get_identifiers()
    }
    return template.safe_substitute(
        {name: f"(\n{subquery})" for name, subquery in subqueries.items()}
    )


def _get_sql_path(query: Callable) -> Path:
    return Path(inspect.getfile(query)).parent / "sql" / f"{query.__name__}.sql"
