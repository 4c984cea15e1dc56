"""Reference SQL definitions that the tests compare query results against.

Each definition is a single DuckDB ``SELECT`` in ``sql/<name>.sql`` that references input tables and
other definitions by name. Definitions in ``sql/shared`` are reusable CTEs, not standalone queries.
"""

import re
from functools import cache
from graphlib import TopologicalSorter
from pathlib import Path

_SQL_DIR = Path(__file__).with_name("sql")
_RELATION_PATTERN = re.compile(r"\b(?:FROM|JOIN)\s+(\w+)")


def get_definition_names() -> set[str]:
    """Return the names of all SQL definitions, including shared ones."""
    return set(_load_sql_files())


def build_definition_sql(name: str) -> str:
    """Build a SQL statement for the named definition that depends only on the input tables."""
    return prepend_ctes(f"SELECT * FROM {name}")


def prepend_ctes(query: str) -> str:
    """Prepend the definitions that ``query`` depends on as CTEs, in dependency order."""
    sql_by_name = _load_sql_files()
    dependencies: dict[str, list[str]] = {}
    pending = sorted(sql_by_name.keys() & _RELATION_PATTERN.findall(query))
    while pending:
        name = pending.pop()
        dependencies[name] = sorted(
            sql_by_name.keys() & _RELATION_PATTERN.findall(sql_by_name[name])
        )
        pending += [
            dependency
            for dependency in dependencies[name]
            if dependency not in dependencies
        ]
    ordered_names = TopologicalSorter(dependencies).static_order()
    ctes = ",\n".join(
        f"{name} AS MATERIALIZED (\n{sql_by_name[name]})" for name in ordered_names
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{query}\n)" if ctes else query


@cache
def _load_sql_files() -> dict[str, str]:
    return {path.stem: path.read_text("utf-8") for path in _SQL_DIR.rglob("*.sql")}
