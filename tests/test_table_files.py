"""Tests for how table rows are split across files. All test data is synthetic."""

import pyarrow.parquet as pq

from rotorwatch.sources import tables
from rotorwatch.sources.store import PredictionTable


def test_high_volume_day_respects_max_rows_per_file(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(tables, "ROWS_PER_FILE", 100)
    columns = "id AS turbine_id", "timestamp_ntz'2014-06-01' AS ts", "0.5d AS proba"
    PredictionTable(spark, tmp_path).replace(spark.range(450).selectExpr(*columns))
    row_counts = [
        pq.read_metadata(file).num_rows for file in tmp_path.rglob("*.parquet")
    ]
    assert (sum(row_counts), max(row_counts)) == (450, 100)
