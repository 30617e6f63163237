"""DuckDB reference queries that define each job's expected output for the tests. They are not designed to scale.

Each statement is stored in the `sql` directory next to its job. A `-- uses: a, b` line declares dependencies on other
statements, and a `-- insert: a` line inlines the text of another statement.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path


def names() -> list[str]:
    """Return the sorted names of all statements."""
    return sorted(_find_sql_files())


def build_query(name: str) -> str:
    """Build a self-contained query over the input tables from the named statement."""
    return prepend_dependency_ctes(_load_sql(name))


def prepend_dependency_ctes(statement: str) -> str:
    """Prepend a statement's direct and transitive dependencies as common table expressions."""
    dependencies: dict[str, str] = {}

    def collect_dependencies(sql: str) -> None:
        for line in re.findall(r"^-- uses: (.*)$", sql, re.MULTILINE):
            for name in line.split(", "):
                if name not in dependencies:
                    body = _load_sql(name)
                    collect_dependencies(body)
                    dependencies[name] = body

    collect_dependencies(statement)
    ctes = ",\n".join(f"{name} AS (\n{body})" for name, body in dependencies.items())
    return f"WITH {ctes}\nSELECT * FROM (\n{statement})" if dependencies else statement


def _load_sql(name: str) -> str:
    sql = _find_sql_files()[name].read_text(encoding="utf-8")
    return re.sub(
        r"^-- insert: (\w+)$",
        lambda match: _load_sql(match[1]),
        sql,
        flags=re.MULTILINE,
    )


@cache
def _find_sql_files() -> dict[str, Path]:
    return {file.stem: file for file in Path(__file__).parent.glob("*/sql/*.sql")}
