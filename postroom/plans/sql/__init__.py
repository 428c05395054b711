"""DuckDB SQL reference implementations of the plans, for independent validation on small inputs.

Each file contains one query and can reference the other queries by name as tables.
"""

import re
from graphlib import TopologicalSorter
from importlib.resources import files

STATEMENTS = {
    file.name.removesuffix(".sql"): file.read_text(encoding="utf-8").strip()
    for file in files(__name__).iterdir()
    if file.name.endswith(".sql")
}


def _resolve_dependencies(name: str) -> dict[str, list[str]]:
    direct_deps = sorted(
        set(re.findall(r"\b(?:FROM|JOIN) (\w+)", STATEMENTS[name])) & set(STATEMENTS)
    )
    return {name: direct_deps} | {
        query: deps
        for dep in direct_deps
        for query, deps in _resolve_dependencies(dep).items()
    }


def build_duckdb_sql(name: str) -> str:
    """Build a self-contained query with its dependencies as CTEs. Expects views named after the input tables."""
    cte_names = TopologicalSorter(_resolve_dependencies(name)).static_order()
    ctes = ",\n".join(
        f"{cte_name} AS MATERIALIZED (\n{STATEMENTS[cte_name]}\n)"
        for cte_name in cte_names
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
