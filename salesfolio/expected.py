"""Reference SQL for validating query results against another engine.

Each query has a ``<query>.sql`` file in the DuckDB dialect next to its implementation. A statement references
warehouse tables by name and can declare dependencies on other statements with a ``-- uses: first, second`` line.
"""

import re
from functools import cache
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


@cache
def statements() -> dict[str, str]:
    """Load every SQL statement in the package, keyed by name."""
    return {
        path.stem: path.read_text("utf-8")
        for path in sorted(Path(__file__).parent.rglob("*.sql"))
    }


def _resolve_dependencies(name: str) -> list[str]:
    direct_deps = [
        dep
        for line in _USES_PATTERN.findall(statements()[name])
        for dep in line.split(", ")
    ]
    return list(
        dict.fromkeys(
            cte_name
            for dep in direct_deps
            for cte_name in (*_resolve_dependencies(dep), dep)
        )
    )


def expected_sql(name: str) -> str:
    """Return the statement ``name`` as a single query, with its dependencies as CTEs."""
    ctes = [
        f"{cte_name} AS (\n{statements()[cte_name]})"
        for cte_name in (*_resolve_dependencies(name), name)
    ]
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM {name}"
