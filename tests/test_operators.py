"""Grid, episode, join and reshape tests against hand-computed or brute-force results."""

import random
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from rotorwatch.operators import episodes, joins, reshape, timeline
from rotorwatch.operators import rows as row_operators
from rotorwatch.session import create_small_dataframe
from rotorwatch.settings import DAY, HOUR, MINUTE, SECOND, EpisodeRule, Grid, Period
from tests.support import assert_same_rows, at, rows


def ticks(*indices):
    return [at("00:00") + i * 5 * SECOND for i in indices]


def test_time_grid_spans_first_to_last_timestamp_inclusive(spark):
    timestamps = create_small_dataframe(
        spark, [(at("00:00") + 3 * DAY,), (at("00:00"),)], "tick timestamp_ntz"
    )
    grid = timeline.time_grid(
        timeline.time_bounds(timestamps, []), 10 * MINUTE, ordered_by=[]
    )
    assert [tick for (tick,) in grid.collect()] == [
        at("00:00") + n * 10 * MINUTE for n in range(433)
    ]


def test_time_grid_is_complete_when_step_does_not_divide_a_day(spark):
    step = 7 * SECOND
    first_tick = at("00:00", "1970-01-01") + 12_000 * step
    span = create_small_dataframe(
        spark,
        [(first_tick, first_tick + 30_000 * step)],
        "first_tick timestamp_ntz, last_tick timestamp_ntz",
    )
    assert rows(timeline.time_grid(span, step)) == [
        (first_tick + n * step,) for n in range(30_001)
    ]


def test_upsample_forward_fills_columns_independently(spark):
    changes = create_small_dataframe(
        spark,
        list(zip(ticks(0, 1, 4), [None, 2, None], [7, None, 9])),
        "tick timestamp_ntz, a int, b int",
    )
    expected = list(zip(ticks(0, 1, 2, 3, 4), [None, 2, 2, 2, 2], [7, 7, 7, 7, 9]))
    assert rows(timeline.upsample(changes, [], 5 * SECOND)) == expected


def test_join_timelines_matches_full_join_of_upsampled_timelines(spark):
    rng = random.Random(3)

    def make_sparse_timeline(column):
        data = [
            (unit, tick, rng.choice([None, 1, 2, 3]))
            for unit in range(150)
            for tick in ticks(*rng.sample(range(12), rng.randrange(4)))
        ]
        return create_small_dataframe(
            spark, data, f"unit int, tick timestamp_ntz, {column} int"
        )

    step = 5 * SECOND
    events = make_sparse_timeline("a").withColumn("rank", F.lit(0))
    changes = make_sparse_timeline("b")
    spans = timeline.join_timelines(events, changes, ["unit"], ["rank"], step)
    left_df, right_df = (
        timeline.upsample(df, ["unit"], step) for df in (events, changes)
    )
    expected = left_df.join(right_df, ["unit", "tick"], "full")
    assert_same_rows(
        timeline.time_grid(spans, step).select(expected.columns), expected.toArrow()
    )


@pytest.mark.parametrize("keys", [["unit"], []])
def test_gap_equal_to_threshold_does_not_split_episode(spark, keys):
    times = ["00:00:00", "06:00:00", "12:00:10", "12:00:20"]
    events = create_small_dataframe(
        spark, [(1, at(time)) for time in times], "unit int, tick timestamp_ntz"
    )
    sessionized = episodes.sessionize(events, keys, "tick", 6 * HOUR)
    assert rows(sessionized, "episode_id", "seconds_since_previous") == [
        (0, None),
        (0, 21600),
        (1, 10),
        (1, 21610),
    ]
    bounds = episodes.episode_bounds(events, keys, "tick", 6 * HOUR)
    assert rows(bounds, "start_ts", "end_ts") == [
        (at("00:00"), at("06:00")),
        (at("12:00:10"), at("12:00:20")),
    ]


@pytest.mark.parametrize("session", ["spark", "cluster"])
@pytest.mark.parametrize("how", ["inner", "left"])
def test_interval_join_matches_naive_range_join(request, session, how):
    spark = request.getfixturevalue(session)
    rng = random.Random(4)

    def random_timestamp():
        return at("00:00") + rng.randrange(300) * 10 * MINUTE

    points = create_small_dataframe(
        spark,
        [(n % 3, random_timestamp()) for n in range(400)],
        "unit int, ts timestamp_ntz",
    )
    starts = [random_timestamp() for _ in range(30)]
    intervals = create_small_dataframe(
        spark,
        [(n % 2, start, start + n % 7 * HOUR) for n, start in enumerate(starts)],
        "unit int, start_ts timestamp_ntz, end_ts timestamp_ntz",
    )
    joined = joins.join_intervals(
        points, intervals, ["unit"], "ts", how, HOUR, 10 * MINUTE
    )
    in_range = "ts BETWEEN start_ts - INTERVAL 1 HOUR AND end_ts + INTERVAL 10 MINUTE"
    condition = F.expr(f"unit = other AND {in_range}")
    expected = points.join(intervals.withColumnRenamed("unit", "other"), condition, how)
    assert_same_rows(joined, expected.drop("other").toArrow())


def test_as_of_join_returns_latest_state_at_or_before_each_row(spark):
    schema = "unit int, ts timestamp_ntz, line int"
    points = create_small_dataframe(
        spark, [(1, at("00:00"), 1), (1, at("01:00"), 2), (2, at("09:00"), 3)], schema
    )
    states = create_small_dataframe(
        spark, [(1, at("01:00"), 9), (1, at("01:00"), 8), (1, at("00:30"), 10)], schema
    )
    joined = joins.join_as_of(points, states, ["unit"], "ts", "line", "state")
    assert rows(joined.select("line", F.col("state.line").alias("found"))) == [
        (1, None),
        (2, 9),
        (3, None),
    ]


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_lookup_join_matches_regular_join(cluster, how):
    large_df = cluster.range(900).select((F.col("id") % 3).alias("unit"), "id")
    lookup_df = create_small_dataframe(
        cluster, [(0, "a"), (1, "b")], "unit bigint, fact string"
    )
    joined = joins.join_lookup(large_df, lookup_df, ["unit"], "id", how)
    assert_same_rows(joined, large_df.join(lookup_df, "unit", how).toArrow())


def test_wide_to_long_round_trip_preserves_rows(spark):
    schema = "unit int, wind double, control_mode string, spare double"
    wide_df = create_small_dataframe(
        spark, [(1, 5.5, " a,b", None), (2, None, None, None)], schema
    )
    sensors = ["wind", "control_mode", "spare"]
    long_df = reshape.to_long(wide_df, sensors)
    assert long_df.count() == 6
    assert_same_rows(
        reshape.to_wide(long_df.where("sensor != 'spare'"), ["unit"], sensors),
        wide_df.toArrow(),
    )
    assert rows(reshape.to_wide(long_df, ["unit"], ["control_mode"])) == [
        (1, " a,b"),
        (2, None),
    ]


def test_normalize_columns_rejects_name_collisions(spark):
    df = spark.range(1).select("id", "id")
    assert reshape.normalize_columns(df.toDF("WEC: ava. Rotation", "Öl")).columns == [
        "wec_ava_rotation",
        "öl",
    ]
    with pytest.raises(ValueError, match="oil_temp"):
        reshape.normalize_columns(df.toDF("Oil temp.", "OIL: TEMP"))


def test_flags_null_and_nonzero_error_codes(spark):
    codes = create_small_dataframe(spark, [(None,), (0,), (1,)], "error_code int")
    assert rows(row_operators.flag_errors(codes)) == [(None, 1), (0, 0), (1, 1)]


def test_deduplication_keeps_first_or_last_row_including_nulls(spark):
    df = create_small_dataframe(
        spark, [(1, 2, 5), (1, 1, None), (1, 3, 6)], "unit int, line int, value int"
    )
    assert rows(row_operators.keep_first(df, ["unit"], ["line"])) == [(1, 1, None)]
    assert rows(row_operators.keep_last(df, ["unit"], ["line"])) == [(1, 3, 6)]


@pytest.mark.parametrize(
    "make",
    [
        lambda: Grid(7 * SECOND),
        lambda: Grid(timedelta(milliseconds=500)),
        lambda: EpisodeRule(gap=timedelta(0)),
        lambda: Period(at("01:00"), at("00:00")),
    ],
)
def test_rejects_invalid_settings(make):
    with pytest.raises(ValueError):
        make()
