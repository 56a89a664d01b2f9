"""Tests for which join inputs are collected on the driver for broadcast. All rows are synthetic."""

from unittest.mock import patch

from pyspark.sql import functions as F

from rotorwatch.operators import joins
from rotorwatch.plans.examples import warning_examples
from rotorwatch.schema import FEATURES, PREDICTIONS_SCHEMA
from rotorwatch.session import create_small_dataframe, stored
from rotorwatch.sources.store import PredictionTable
from tests.support import at, rows

TIMES_SCHEMA = "turbine_id bigint, ts timestamp_ntz"
EPISODES_SCHEMA = "turbine_id bigint, start_ts timestamp_ntz, end_ts timestamp_ntz"


def test_intervals_over_row_limit_are_not_broadcast_despite_small_files(
    spark, monkeypatch, capsys
):
    monkeypatch.setattr(joins, "BROADCAST_ROWS", 5)
    episodes_df = stored(
        create_small_dataframe(spark, [(1, at("01:00"), at("20:00"))], EPISODES_SCHEMA)
    )
    readings_df = create_small_dataframe(
        spark, [(1, at("00:30")), (1, at("12:00"))], TIMES_SCHEMA
    )
    joined_df = joins.join_intervals(
        readings_df, episodes_df, ["turbine_id"], "ts", "left"
    )
    assert [row.start_ts for row in sorted(joined_df.collect())] == [None, at("01:00")]
    joined_df.explain()
    assert "Broadcast" not in capsys.readouterr().out


def test_finding_new_rows_does_not_broadcast_existing_keys(spark, tmp_path, capsys):
    table = PredictionTable(spark, tmp_path)
    table.replace(
        create_small_dataframe(spark, [(1, at("00:00"), 0.5)], PREDICTIONS_SCHEMA)
    )
    new_df = table.absent(
        create_small_dataframe(
            spark, [(1, at("00:00")), (1, at("00:10"))], TIMES_SCHEMA
        )
    )
    assert new_df.collect() == [(1, at("00:10"))]
    new_df.explain()
    assert "Broadcast" not in capsys.readouterr().out


def test_warning_examples_do_not_explode_episodes_per_hour(spark):
    episodes_df = create_small_dataframe(
        spark, [(1, at("00:20"), at("20:00"))], EPISODES_SCHEMA
    )
    healthy_times = [
        at("23:10", "2014-05-31"),
        at("23:20", "2014-05-31"),
        at("00:10"),
        at("20:10"),
    ]
    readings_df = create_small_dataframe(
        spark, [(1, ts) for ts in (*healthy_times, at("12:00"))], TIMES_SCHEMA
    )
    readings_df = readings_df.withColumns(
        dict.fromkeys(["line_id", *FEATURES], F.lit(1))
    )
    with patch.object(
        joins, "broadcast_if_small", wraps=joins.broadcast_if_small
    ) as broadcast_spy:
        labelled_df = warning_examples(readings_df, episodes_df)
    assert rows(labelled_df, "ts", "fault_ahead") == [*zip(healthy_times, [0, 1, 1, 0])]
    assert broadcast_spy.call_args.args[0].count() == 2
