"""DuckDB reference SQL that defines each query's expected result independently of the Spark code.

A query's SQL lives in `sql/<query name>.sql` in the query's package. It references input tables by name and may
use the shared common table expressions (CTEs) in `plans/sql`, which are prepended as needed.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from importlib import resources


def get_query_sql(query: Callable[..., object]) -> str | None:
    """Return the full SQL statement for a query function, or None if it has no SQL equivalent."""
    package = query.__module__.rpartition(".")[0]
    if not package:
        return None
    sql_file = resources.files(package) / "sql" / f"{query.__name__}.sql"
    return (
        prepend_shared_ctes(sql_file.read_text(encoding="utf-8"))
        if sql_file.is_file()
        else None
    )


def prepend_shared_ctes(query_sql: str) -> str:
    """Prepend the shared CTEs that a statement depends on, directly or transitively."""
    cte_files = {
        file.name.removesuffix(".sql"): file
        for file in (resources.files(__package__) / "sql").iterdir()
    }
    required_ctes: dict[str, str] = {}

    def collect_dependencies(sql: str) -> None:
        for name in re.findall(r"\b(?:FROM|JOIN|UNPIVOT) (\w+)", sql):
            if name in cte_files and name not in required_ctes:
                definition = cte_files[name].read_text(encoding="utf-8")
                collect_dependencies(definition)
                required_ctes[name] = definition

    collect_dependencies(query_sql)
    if not required_ctes:
        return query_sql
    definitions = ",\n".join(
        f"{name} AS (\n{definition})" for name, definition in required_ctes.items()
    )
    return f"WITH {definitions}\nSELECT * FROM (\n{query_sql})"
