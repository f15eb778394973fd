"""DuckDB SQL reference implementations that the tests compare the queries against.

Each file contains one SELECT, which may reference the landing tables and other files by name.
"""

import re
from importlib.resources import files

_SQL_BY_NAME = {
    file.name.removesuffix(".sql"): file.read_text(encoding="utf-8")
    for file in files(__name__).iterdir()
    if file.name.endswith(".sql")
}


def has_sql(name: str) -> bool:
    return name in _SQL_BY_NAME


def get_sql(name: str) -> str:
    """Return the full statement for the named SQL file, including its dependencies."""
    return build_statement(f"SELECT * FROM {name}")


def build_statement(query: str) -> str:
    """Prepend the SQL files that a SELECT depends on as common table expressions."""
    ctes = ",\n".join(
        f"{name} AS (\n{_SQL_BY_NAME[name]})" for name in _resolve_dependencies(query)
    )
    return f"WITH {ctes}\n{query}"


def _resolve_dependencies(query: str) -> list[str]:
    direct_deps = [
        name
        for name in re.findall(r"\b(?:FROM|JOIN) (\w+)", query)
        if name in _SQL_BY_NAME
    ]
    return list(
        dict.fromkeys(
            dep
            for name in direct_deps
            for dep in [*_resolve_dependencies(_SQL_BY_NAME[name]), name]
        )
    )
