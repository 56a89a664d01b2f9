"""Test corpora and helpers. All texts are synthetic."""

import random
from collections.abc import Hashable, Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rotorwatch.session import create_small_dataframe

LONG_TEXT = " ".join(f"word{i % 977} and{i % 13}" for i in range(40_000))

# Null and empty values, a very long text, a duplicate row, a duplicate id and null ids.
EDGE_CASE_ROWS = [
    (1, None, "web"),
    (2, "", None),
    (3, " \t\n", "web"),
    (4, LONG_TEXT, "books"),
    (5, "Twice the same row", "web"),
    (5, "Twice the same row", "web"),
    (6, "One id, first text", "web"),
    (6, "Zwei Texte für eine Nummer: 数字 🙂", "books"),
    (None, "Twice the same row", None),
    (None, "Nobody's text", "web"),
    (-(2**63), "The lowest id", "web"),
]

# Names that the operators use for their own output and intermediate columns.
COLLIDING_COLUMNS = (
    *(
        "kept",
        "keep_id",
        "component_id",
        "fingerprint",
        "hash",
        "content",
        "row",
        "key",
        "ids",
    ),
    *(
        "words",
        "_words",
        "_row",
        "start",
        "length",
        "bytes",
        "count",
        "p_toxic",
        "host",
        "a.b",
    ),
)


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from `(doc_id, text[, source])` rows; `source` defaults to "web"."""
    padded_rows = [(*row, "web")[:3] for row in rows]
    return create_small_dataframe(
        spark, padded_rows, "doc_id long, text string, source string"
    ).coalesce(3)


def with_colliding_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(F.lit("extra").alias(name) for name in COLLIDING_COLUMNS))


def random_text(rng: random.Random, num_words: int) -> str:
    syllables = ["ka", "lo", "mi", "ne", "pu", "ra", "si", "to", "vu", "ze"]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(num_words)
    )


def read_table_rows(data_dir: str, name: str, *columns: str) -> list[tuple]:
    table = pq.read_table(Path(data_dir) / f"{name}.parquet", columns=list(columns))
    return [tuple(row.values()) for row in table.to_pylist()]


def run_sql_on_tables(query: str, **tables: pa.Table) -> pa.Table:
    with duckdb.connect() as connection:
        for name, table in tables.items():
            connection.register(name, table)
        return connection.sql(query).to_arrow_table()


def reference_components(nodes: Iterable[Hashable], edges: Iterable[tuple]) -> dict:
    """Map each node to the smallest node in its connected component, using union-find."""
    parents = {node: node for node in nodes}

    def find_root(node: Hashable) -> Hashable:
        while parents[node] != node:
            parents[node] = node = parents[parents[node]]
        return node

    for left, right in edges:
        low, high = sorted((find_root(left), find_root(right)))
        parents[high] = low
    return {node: find_root(node) for node in parents}


def sort_nulls_first(rows: Iterable[tuple]) -> list[tuple]:
    """Sort rows with nulls first, matching Spark's default ordering."""
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
