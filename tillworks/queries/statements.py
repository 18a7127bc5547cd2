"""DuckDB SQL reference implementations, used to verify query results independently.

Each file in `sql/` is a single SELECT that references archive tables and other SQL files by name.
"""

from __future__ import annotations

import re
from importlib.resources import files

_SQL_DIR = files(__package__) / "sql"


def has_statement(name: str) -> bool:
    return (_SQL_DIR / f"{name}.sql").is_file()


def statement(name: str) -> str:
    """Return the named SQL file as a self-contained statement."""
    return inline_dependencies(f"SELECT * FROM {name}")


def inline_dependencies(query: str) -> str:
    """Prepend the SQL files that `query` depends on as CTEs, in dependency order."""
    ctes: dict[str, str] = {}

    def collect_dependencies(sql: str) -> None:
        for name in re.findall(r"\b(?:FROM|JOIN) (\w+)", sql):
            if name not in ctes and has_statement(name):
                body = (_SQL_DIR / f"{name}.sql").read_text(encoding="utf-8")
                collect_dependencies(body)
                ctes[name] = f"{name} AS (\n{body})"

    collect_dependencies(query)
    return "WITH " + ",\n".join(ctes.values()) + f"\n{query}"
