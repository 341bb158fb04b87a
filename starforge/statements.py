"""Load each query's reference DuckDB SQL from the ``sql`` directory next to its code.

The statements are written for clarity rather than scale, and tests compare query results against them.
A ``-- uses: a, b`` directive declares dependencies on other statements, whose results can be read as tables.
"""

from __future__ import annotations

import re
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def _read_statement(name: str) -> str:
    for path in Path(__file__).parent.glob(f"*/sql/{name}.sql"):
        return path.read_text(encoding="utf-8")
    raise KeyError(f"There is no statement called {name}")


def _resolve_dependencies(sql: str) -> dict[str, str]:
    """Return the transitive dependencies of ``sql`` in topological order."""
    dependencies: dict[str, str] = {}
    for line in _USES_PATTERN.findall(sql):
        for name in line.split(", "):
            statement = _read_statement(name)
            dependencies |= _resolve_dependencies(statement) | {name: statement}
    return dependencies


def inline_dependencies(sql: str) -> str:
    """Inline the dependencies of ``sql`` as CTEs, producing a single query over the landed tables."""
    ctes = ",\n".join(
        f"{name} AS (\n{statement})"
        for name, statement in _resolve_dependencies(sql).items()
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{sql}\n)" if ctes else sql


def load_statement(name: str) -> str:
    """Load the named statement as a single query over the landed tables."""
    return inline_dependencies(_read_statement(name))
