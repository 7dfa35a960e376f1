"""Independent DuckDB reference implementations of the corpus queries that SQL can express."""

from __future__ import annotations

from importlib.resources import files


def get_query_sql(name: str) -> str:
    """Return the SQL for the query `name`. The SQL references the corpus tables by name."""
    return (files(__name__) / f"{name}.sql").read_text("utf-8")
