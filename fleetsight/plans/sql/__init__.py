"""Independent DuckDB SQL reference queries that define each plan's expected output.

The queries read the input tables by name and favour readability over performance.
A `{{name}}` placeholder expands to the common table expression in `fragments/<name>.sql`.
"""

from __future__ import annotations

import re
from importlib.resources import files

_FRAGMENT_PATTERN = re.compile(r"\{\{(\w+)\}\}")


def load_statements() -> dict[str, str]:
    """Return the SQL statements keyed by plan name, with fragments expanded."""
    sql_dir = files(__name__)

    def read_fragment(match: re.Match[str]) -> str:
        return (sql_dir / "fragments" / f"{match[1]}.sql").read_text("utf-8").strip()

    return {
        file.name.removesuffix(".sql"): _FRAGMENT_PATTERN.sub(
            read_fragment, file.read_text("utf-8")
        )
        for file in sorted(sql_dir.iterdir(), key=lambda file: file.name)
        if file.name.endswith(".sql")
    }
