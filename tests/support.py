"""Shared test helpers."""

from collections.abc import Iterator
from contextlib import contextmanager
from datetime import datetime
from pathlib import Path
from unittest.mock import patch

import duckdb
import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame

from rotorwatch.schema import FEATURES
from rotorwatch.sources.folders import Folder

TABLES = (
    "scada_files",
    "scada_raw",
    "status_log",
    "fault_log",
    "sensor_store",
    "stored_predictions",
    "forest_nodes",
)


def at(time_str: str, day: str = "2014-06-01") -> datetime:
    """Build a datetime on `day` from a time string such as `00:10` or `06:00:10`."""
    return datetime.fromisoformat(f"{day} {time_str}")


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect a small DataFrame as sorted tuples, nulls first."""
    selected_df = df.select(*columns) if columns else df
    return [tuple(row) for row in selected_df.orderBy(selected_df.columns).collect()]


def run_sql(statement: str, data_dir: str | Path) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in `data_dir`."""
    with duckdb.connect() as connection:
        for table in TABLES:
            path = Path(data_dir) / f"{table}.parquet"
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(table)
        return connection.sql(statement).to_arrow_table()


def assert_same_rows(actual: DataFrame | pa.Table, expected: pa.Table) -> None:
    """Assert equal column names, types and rows, ignoring row order and with a float tolerance."""
    if isinstance(actual, DataFrame):
        actual = actual.toArrow()
    assert actual.column_names == expected.column_names
    assert [_type_name(field.type) for field in actual.schema] == [
        _type_name(f.type) for f in expected.schema
    ]
    assert actual.num_rows == expected.num_rows

    sortable_fields = [
        field for field in actual.schema if not pa.types.is_list(field.type)
    ]
    sortable_fields.sort(key=lambda field: pa.types.is_floating(field.type))
    sort_keys = [(field.name, "ascending") for field in sortable_fields]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in actual.column_names:
        actual_col = actual[name]
        expected_col = expected[name]
        if pa.types.is_floating(actual_col.type):
            assert actual_col.is_null().equals(expected_col.is_null()), name
            np.testing.assert_allclose(
                actual_col, expected_col, rtol=1e-9, atol=1e-12, err_msg=name
            )
        else:
            assert actual_col.cast(expected_col.type).equals(expected_col), name


def _type_name(arrow_type: pa.DataType) -> str:
    return (
        f"list<{arrow_type.value_type}>"
        if pa.types.is_list(arrow_type)
        else str(arrow_type)
    )


def make_scada_line(
    line_id: int, date_time: str | None, wind: float | None = 1.0, **overrides
) -> tuple:
    """Build a raw SCADA row for turbine 1, using defaults for any fields not overridden."""
    fields = {
        "turbine_id": 1,
        "date_time": date_time,
        "logger_time": 1,
        "error_code": 0,
    }
    fields |= dict.fromkeys(FEATURES, 1.0) | {FEATURES[0]: wind, "control_mode": "auto"}
    return (line_id, *(fields | overrides).values())


def roc_auc(
    proba: np.ndarray, pos_weights: np.ndarray, neg_weights: np.ndarray
) -> float:
    """Compute ROC AUC by pairwise comparison, with per-row faulty (pos) and normal (neg) weights."""
    pair_scores = (
        np.sign(proba[pos_weights > 0, None] - proba[None, neg_weights > 0]) + 1
    ) / 2
    return (
        pos_weights[pos_weights > 0]
        @ pair_scores
        @ neg_weights[neg_weights > 0]
        / pos_weights.sum()
        / neg_weights.sum()
    )


@contextmanager
def crash_before_commit(path: Path) -> Iterator[None]:
    """Simulate a crash after the next write under `path` is staged but before it is committed."""
    original_adding = Folder.adding

    @contextmanager
    def stage_then_fail(folder: Folder, name: str) -> Iterator[str]:
        with original_adding(folder, name) as staging_path:
            yield staging_path
            if folder.path.startswith(str(path)):
                raise OSError("simulated crash")

    with patch.object(Folder, "adding", stage_then_fail), pytest.raises(
        Exception, match="simulated crash"
    ):
        yield
