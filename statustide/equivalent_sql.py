"""Equivalent DuckDB SQL for validating query results without Spark.

A query's SQL is stored next to its module as ``<function name>.sql``. Statements reference the stored tables
by name and may use the shared relations in ``sources/*.sql``.
"""

import inspect
import re
from collections.abc import Callable
from pathlib import Path

_SHARED_RELATION_PATHS = {
    path.stem: path
    for path in sorted((Path(__file__).parent / "sources").glob("*.sql"))
}


def _sql_path(query: Callable) -> Path:
    return Path(inspect.getfile(query)).with_name(f"{query.__name__}.sql")


def _collect_shared_relations(statement: str, relations: dict[str, str]) -> None:
    for name in re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", statement):
        if name in _SHARED_RELATION_PATHS and name not in relations:
            body = _SHARED_RELATION_PATHS[name].read_text(encoding="utf-8")
            _collect_shared_relations(body, relations)
            relations[name] = body


def with_shared_relations(statement: str) -> str:
    """Make ``statement`` self-contained by prepending the shared relations it references as CTEs."""
    relations: dict[str, str] = {}
    _collect_shared_relations(statement, relations)
    if not relations:
        return statement
    ctes = ",\n".join(
        f"{name} AS MATERIALIZED (\n{body})" for name, body in relations.items()
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{statement}\n)"


def has_equivalent_sql(query: Callable) -> bool:
    """Return whether ``query`` has a SQL equivalent. Approximate queries and ML models do not."""
    return _sql_path(query).exists()


def equivalent_sql(query: Callable) -> str:
    """Return a self-contained SQL statement that produces the same rows as ``query``."""
    return with_shared_relations(_sql_path(query).read_text(encoding="utf-8"))
