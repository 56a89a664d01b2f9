"""DuckDB SQL reference implementations of the queries with exact results.

The SQL uses naive techniques (dense grids, whole-series windows, inequality joins) where the
library uses scalable ones, so it serves as an independent check. `<query>.sql` reads the data
directory's tables by name, and may use the views defined in `shared/`.
"""

import re
from importlib.resources import files


def expected_sql(query_name: str) -> str:
    """Return the complete reference SQL statement for a named query."""
    return prepend_shared_views(
        (files(__name__) / f"{query_name}.sql").read_text("utf-8")
    )


def list_sql_queries() -> list[str]:
    """Return the sorted names of the queries that have reference SQL."""
    filenames = (entry.name for entry in files(__name__).iterdir())
    return sorted(
        name.removesuffix(".sql") for name in filenames if name.endswith(".sql")
    )


def prepend_shared_views(statement: str) -> str:
    """Prepend the shared views that `statement` depends on as CTEs, in dependency order."""
    views = {
        entry.name.removesuffix(".sql"): entry.read_text("utf-8")
        for entry in (files(__name__) / "shared").iterdir()
    }
    ctes: dict[str, str] = {}

    def resolve_dependencies(sql: str) -> None:
        for name in re.findall(r"(?:FROM|JOIN) (\w+)", sql):
            if name in views and name not in ctes:
                resolve_dependencies(views[name])
                ctes[name] = f"{name} AS (\n{views[name]})"

    resolve_dependencies(statement)
    if not ctes:
        return statement
    return "WITH " + ",\n".join(ctes.values()) + f"\nSELECT * FROM (\n{statement})"
