"""Reference implementations of the queries in plain DuckDB SQL.

The statements favour a direct translation of each rule over performance, so they serve both as
documentation and as an independent check of the Spark code. A file declares its dependencies
in a comment line such as ``-- uses: outage_facts, unit_dimension``.
"""

import re
from functools import cache
from pathlib import Path


@cache
def _files() -> dict[str, str]:
    return {
        path.stem: path.read_text("utf-8")
        for path in Path(__file__).parent.rglob("*.sql")
    }


def has_statement(name: str) -> bool:
    """Return whether the named query has a reference SQL statement."""
    return name in _files()


def _resolve_dependencies(name: str) -> list[str]:
    declared = " ".join(re.findall(r"^-- uses:(.*)$", _files()[name], re.MULTILINE))
    deps = [
        dep
        for direct_dep in re.findall(r"\w+", declared)
        for dep in _resolve_dependencies(direct_dep)
    ]
    return list(dict.fromkeys([*deps, name]))


def build_statement(name: str) -> str:
    """Build a statement with its dependencies as CTEs. Input tables must be registered by name."""
    ctes = (
        f"{cte_name} AS MATERIALIZED (\n{_files()[cte_name]})"
        for cte_name in _resolve_dependencies(name)
    )
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM {name}"
