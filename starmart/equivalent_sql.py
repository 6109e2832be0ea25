"""Equivalent DuckDB SQL for the queries, used as a readable specification and a cross-check."""

import inspect
from collections.abc import Callable
from pathlib import Path


def load_equivalent_sql(query: Callable) -> str | None:
    """Load ``<query name>.sql`` from the query module's folder, or return None if it is missing."""
    path = Path(inspect.getfile(query)).with_name(f"{query.__name__}.sql")
    return (
        with_shared_views(path.read_text(encoding="utf-8")) if path.exists() else None
    )


def with_shared_views(statement: str) -> str:
    """Wrap a statement with ``shared_views.sql``, which reads a data folder's tables by name."""
    views = Path(__file__).with_name("shared_views.sql").read_text(encoding="utf-8")
    return f"{views}SELECT * FROM (\n{statement})"
