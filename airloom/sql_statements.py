"""Reference SQL implementations of the queries, in the DuckDB dialect.

Each statement is named after its query and stored in the adjacent ``sql`` directory. Statements
favor clarity over scalability, and the tests compare query results against them. Files whose
names start with an underscore define shared CTEs.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path

_SHARED_CTE_PATTERN = re.compile(r"\b(?:FROM|JOIN) (_\w+)")


def build_statements() -> dict[str, str]:
    """Build a self-contained statement over the input tables for each query with reference SQL."""
    return {
        name: with_shared_ctes(sql) for name, sql in _texts().items() if name[0] != "_"
    }


def with_shared_ctes(statement: str) -> str:
    """Prepend the definitions of the shared CTEs that a statement references."""
    ctes = ",\n".join(
        f"{name} AS (\n{_texts()[name]})" for name in _resolve_shared_ctes(statement)
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{statement})" if ctes else statement


@cache
def _texts() -> dict[str, str]:
    paths = sorted(Path(__file__).parent.glob("*/sql/*.sql"))
    return {path.stem: path.read_text(encoding="utf-8") for path in paths}


def _resolve_shared_ctes(statement: str) -> list[str]:
    """Return the shared CTEs that a statement transitively depends on, in topological order."""
    dependencies = []
    for name in _SHARED_CTE_PATTERN.findall(statement):
        dependencies += [*_resolve_shared_ctes(_texts()[name]), name]
    return list(dict.fromkeys(dependencies))
