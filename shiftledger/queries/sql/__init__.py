"""DuckDB SQL reference implementations of the queries, used to validate the Spark code independently.

Each `.sql` file contains one statement over views named after the input tables. A `-- uses: a, b as c`
directive on the first line exposes `a.sql` and `b.sql` as the CTEs `a` and `c`, along with their transitive
dependencies. Files prefixed with `_` are used only as dependencies.
"""

from __future__ import annotations

import re
from importlib.resources import files


def statement_names() -> list[str]:
    """Return the sorted names of the queries that have a SQL statement."""
    filenames = (path.name for path in files(__name__).iterdir())
    return sorted(
        name.removesuffix(".sql")
        for name in filenames
        if name.endswith(".sql") and not name.startswith("_")
    )


def load_statement(name: str) -> str:
    """Load a query's SQL statement with its dependencies resolved."""
    return resolve_dependencies(_read(name))


def resolve_dependencies(sql: str) -> str:
    """Return `sql` with its transitive dependencies prepended as materialized CTEs."""
    ctes: dict[str, str] = {}
    _collect_dependencies(sql, ctes)
    if not ctes:
        return sql
    definitions = ",\n".join(
        f"{cte_name} AS MATERIALIZED (\n{body})" for cte_name, body in ctes.items()
    )
    return f"WITH {definitions}\nSELECT * FROM (\n{sql})"


def _collect_dependencies(sql: str, ctes: dict[str, str]) -> None:
    uses_match = re.match(r"-- uses: (.+)", sql)
    for dependency in uses_match[1].split(", ") if uses_match else []:
        name, _, alias = dependency.partition(" as ")
        if (alias or name) not in ctes:
            _collect_dependencies(_read(name), ctes)
            ctes[alias or name] = _read(name)


def _read(name: str) -> str:
    return files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
