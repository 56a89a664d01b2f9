"""Tests for replaying an archive in batches. All data is synthetic."""

from unittest.mock import patch

import pytest
from pyspark.sql import DataFrameWriter

from rotorwatch import schema
from rotorwatch.queries.streams import stream_hourly_sensor_stats
from rotorwatch.session import create_small_dataframe
from rotorwatch.streaming.dashboards import hourly_stats_table
from rotorwatch.streaming.replay import deliver
from tests.awkward_fleet import write_table
from tests.support import at, rows


def test_archive_is_replayed_in_order_without_partitioned_write(spark, tmp_path):
    reader = spark.read.schema("id bigint").option("recursiveFileLookup", True)
    with patch.object(DataFrameWriter, "partitionBy", side_effect=AssertionError):
        for batch_id in deliver(spark.range(900), "id", tmp_path):
            delivered_rows = rows(reader.parquet(str(tmp_path)))
            assert delivered_rows == [(i,) for i in range(len(delivered_rows))]
            assert len(delivered_rows) == pytest.approx(300 * (batch_id + 1), abs=20)
    assert len(delivered_rows) == 900


def test_hourly_stats_partition_only_by_month_and_handle_empty_batches(spark, tmp_path):
    records = [(1, "grid_power", at(f"00:{n}0"), float(n), None) for n in range(3)]
    write_table(tmp_path / "sensor_store.parquet", schema.RECORDS_SCHEMA, records)
    original_partition_by = DataFrameWriter.partitionBy
    with patch.object(
        DataFrameWriter, "partitionBy", autospec=True, side_effect=original_partition_by
    ) as partition_by_spy:
        hourly_stats = stream_hourly_sensor_stats(spark, tmp_path)
    assert {call.args[1:] for call in partition_by_spy.call_args_list} == {("month",)}
    assert rows(hourly_stats) == [(1, "grid_power", at("00:00"), 3, 0, 0.0, 1.0, 2.0)]


def test_reads_latest_hourly_stats_without_map_side_sort(spark, tmp_path, capsys):
    table = hourly_stats_table(spark, tmp_path).create()
    for batch_id, hours in enumerate([["00:00", "01:00"], ["01:00"]]):
        updates = [
            (1, "grid_power", at(hour), batch_id + 1, 0, *[0.0] * 4, False)
            for hour in hours
        ]
        table.write_batch(
            batch_id, create_small_dataframe(spark, updates, table.layout.schema)
        )
    assert rows(table.read(), "hour_start", "records") == [
        (at("00:00"), 1),
        (at("01:00"), 2),
    ]
    table.read().explain()
    _, pre_shuffle_plan = capsys.readouterr().out.split("Exchange")
    assert "Sort" not in pre_shuffle_plan and "Aggregate" not in pre_shuffle_plan
