"""Edge-case tests for timelines, episodes and training rows, with hand-computed expected values."""

import pytest
from pyspark.sql import functions as F

from rotorwatch import schema
from rotorwatch.plans import examples, faults, features, status
from rotorwatch.schema import FEATURES
from rotorwatch.session import create_small_dataframe
from rotorwatch.settings import MINUTE, SECOND, EpisodeRule, Grid
from rotorwatch.sources.fleet import Fleet
from rotorwatch.sources.logs import FAULT_LOG, STATUS_LOG
from tests.support import assert_same_rows, at, rows

WIND = FEATURES[0]
COARSE_GRID = Grid(step=5 * MINUTE)


def valid(spark, log, lines):
    return log.valid(create_small_dataframe(spark, lines, log.schema))


def test_latest_status_per_tick_is_forward_filled(spark):
    lines = [
        (n, 1, f"1/6/2014 0:00:{second:02}", 200, 0, "")
        for n, second in enumerate((1, 4, 6, 21))
    ]
    ticks_df = status.status_timeline(valid(spark, STATUS_LOG, lines), 5 * SECOND)
    _, record_ids, codes = zip(
        *rows(ticks_df, "tick", "status_record_id", "main_status")
    )
    assert record_ids == (0, 2, 2, 2, 3)
    assert set(codes) == {200}


def test_episode_codes_are_listed_in_order_of_appearance(spark):
    events = [
        ("00:00:01", "B"),
        ("00:00:03", "A"),
        ("00:00:05", "B"),
        ("06:00:00", "A"),
        ("12:00:10", "C"),
    ]
    lines = [
        (n, 1, f"2014-06-01 {time_str}", code)
        for n, (time_str, code) in enumerate(events)
    ]
    assert rows(faults.summarize_episodes(valid(spark, FAULT_LOG, lines))) == [
        (1, 0, at("00:00"), at("06:00"), 2, "B,A"),
        (1, 1, at("12:00:10"), at("12:00:10"), 1, "C"),
    ]


def test_fault_code_sets_only_its_own_flag(spark):
    ticks_df = faults.group_faults_by_tick(
        valid(spark, FAULT_LOG, [(1, 1, "2014-06-01 00:00:00", "F1.5")])
    )
    flags = faults.add_flag_columns(ticks_df, ["F1", "F1.5"]).first()
    assert (flags["Fault_F1"], flags["Fault_F1.5"]) == (0, 1)


@pytest.mark.parametrize("grid", [Grid(10 * SECOND), Grid(MINUTE)])
def test_tick_counts_match_expanded_training_set(spark, awkward_fleet, grid):
    fleet = Fleet(spark, awkward_fleet)
    expected_df = (
        examples.training_set(fleet.readings(), fleet.faults(), grid=grid)
        .dropna(subset=FEATURES)
        .groupBy("line_id")
        .agg(F.count("*").alias("ticks"), F.sum("is_fault").alias("fault_ticks"))
    )
    actual_df = examples.training_readings(fleet.readings(), fleet.faults(), grid=grid)
    assert_same_rows(actual_df.select(expected_df.columns), expected_df.toArrow())


def test_training_set_rejects_episode_gap_shorter_than_bucket(spark, awkward_fleet):
    fleet = Fleet(spark, awkward_fleet)
    with pytest.raises(ValueError, match="two episodes"):
        examples.training_set(
            fleet.readings(), fleet.faults(), rule=EpisodeRule(gap=MINUTE)
        )


def test_supports_custom_computed_features(spark):
    readings = [
        ("power", "00:00", 8.0),
        ("wind", "00:00", 2.0),
        ("wind", "00:10", None),
        ("power", "00:20", 1.0),
    ]
    records_df = create_small_dataframe(
        spark,
        [(1, s, at(time_str), v, None) for s, time_str, v in readings],
        schema.RECORDS_SCHEMA,
    )
    computed_features = {
        "yield": features.ComputedFeature(
            ("power", "wind"), lambda power, wind: power / wind
        )
    }
    vectors_df = features.feature_vectors(
        records_df, ["wind", "yield", "has_missing"], computed_features
    )
    assert rows(vectors_df) == [
        (1, at("00:00"), [2.0, 4.0, 1.0], True),
        (1, at("00:10"), [None, None, 1.0], False),
    ]
