"""DuckDB SQL reference implementations of the corpus queries that have exact results."""

from importlib.resources import files


def expected_sql(query_name: str) -> str:
    """Return the reference SQL for a query. The SQL reads the data directory's tables by name."""
    return (files(__name__) / f"{query_name}.sql").read_text("utf-8")
