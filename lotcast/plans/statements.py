"""Reference DuckDB SQL for the queries, used as an independent check of the Spark plans.

A statement reads the raw tables by name. It may also depend on other statements, which it
declares on a line of the form ``-- needs: first, second``.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path

DEPENDENCY_PATTERN = re.compile(r"^-- needs: (.+)$", re.MULTILINE)


@cache
def _load_sql_files() -> dict[str, str]:
    return {
        path.stem: path.read_text(encoding="utf-8")
        for path in sorted(Path(__file__).parent.glob("*/*.sql"))
    }


def list_statement_names() -> list[str]:
    """Return the names of all statements."""
    return list(_load_sql_files())


def _resolve_dependencies(sql: str) -> list[str]:
    """Return the direct and transitive dependencies of ``sql`` in topological order."""
    direct_deps = [
        name.strip()
        for line in DEPENDENCY_PATTERN.findall(sql)
        for name in line.split(",")
    ]
    return list(
        dict.fromkeys(
            dep
            for name in direct_deps
            for dep in (*_resolve_dependencies(_load_sql_files()[name]), name)
        )
    )


def inline_dependencies(sql: str) -> str:
    """Prepend the dependencies of ``sql`` as CTEs, so that it requires only the raw tables."""
    ctes = ",\n".join(
        f"{name} AS (\n{_load_sql_files()[name]})"
        for name in _resolve_dependencies(sql)
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{sql})" if ctes else sql


def get_statement(name: str) -> str:
    """Return the standalone SQL for the named query."""
    return inline_dependencies(_load_sql_files()[name])
