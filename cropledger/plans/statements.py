"""Independent reference implementations of the named queries in DuckDB SQL.

Each ``sql/<query>.sql`` holds one statement, where ``{{name}}`` includes ``sql/shared/<name>.sql``.
"""

from __future__ import annotations

import re
from importlib.resources import files

_SQL_DIR = files("cropledger.plans") / "sql"


def _expand_includes(sql: str) -> str:
    def render_include(match: re.Match) -> str:
        fragment = (_SQL_DIR / "shared" / f"{match[1]}.sql").read_text(encoding="utf-8")
        return f"(\n{_expand_includes(fragment)})"

    return re.sub(r"\{\{([a-z_]+)\}\}", render_include, sql)


def load_sql_statements() -> dict[str, str]:
    """Load all available SQL statements with includes expanded, keyed by query name."""
    return {
        entry.name.removesuffix(".sql"): _expand_includes(
            entry.read_text(encoding="utf-8")
        )
        for entry in sorted(_SQL_DIR.iterdir(), key=lambda entry: entry.name)
        if entry.name.endswith(".sql")
    }
