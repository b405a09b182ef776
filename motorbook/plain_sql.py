"""Plain SQL reference implementations of the jobs, used as a readable specification and an independent check.

Each package has a `sql` directory with one DuckDB query per output. The queries are written for clarity rather
than scale. They reference the archive's tables, and each other, by name.
"""

import re
from functools import cache
from graphlib import TopologicalSorter
from pathlib import Path

_RELATION = re.compile(r"\b(?:FROM|JOIN)\s+(\w+)")


@cache
def definitions() -> dict[str, str]:
    """Load the SQL text of every query, keyed by name."""
    return {
        path.stem: path.read_text("utf-8")
        for path in sorted(Path(__file__).parent.glob("*/sql/*.sql"))
    }


def resolve_dependencies(sql: str) -> list[str]:
    """Return the names of the queries that `sql` depends on, directly or transitively, in topological order."""
    graph, pending = {}, _direct_dependencies(sql)
    while pending:
        name = pending.pop()
        if name not in graph:
            graph[name] = _direct_dependencies(definitions()[name])
            pending += graph[name]
    return list(TopologicalSorter(graph).static_order())


def prepend_ctes(sql: str) -> str:
    """Make `sql` self-contained by prepending its dependencies as CTEs."""
    ctes = [
        f"{name} AS MATERIALIZED (\n{definitions()[name]})"
        for name in resolve_dependencies(sql)
    ]
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM (\n{sql})" if ctes else sql


def build_statement(name: str) -> str:
    """Build the named query as a standalone statement that depends only on the archive's tables."""
    return prepend_ctes(definitions()[name])


def _direct_dependencies(sql: str) -> list[str]:
    return [name for name in _RELATION.findall(sql) if name in definitions()]
