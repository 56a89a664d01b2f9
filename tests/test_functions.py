"""Tests for column expressions, with hand-computed expected values."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from rotorwatch.functions import times, values
from rotorwatch.settings import HOUR, MINUTE, SECOND
from rotorwatch.sources.logs import (
    FAULT_TIME_FORMAT,
    SCADA_TIME_FORMAT,
    STATUS_TIME_FORMAT,
)
from tests.support import at


@pytest.fixture
def evaluate(spark):
    def evaluate_expression(expression, data_type, inputs):
        df = spark.createDataFrame([(value,) for value in inputs], f"x {data_type}")
        return [result for (result,) in df.select(expression).collect()]

    return evaluate_expression


def test_parse_time_follows_field_order_of_each_format(evaluate):
    month_first = evaluate(
        times.parse_time("x", SCADA_TIME_FORMAT),
        "string",
        ["1/2/2015 3:04", "01/02/2015 03:04"],
    )
    assert month_first == [datetime(2015, 1, 2, 3, 4)] * 2
    day_first = evaluate(
        times.parse_time("x", STATUS_TIME_FORMAT), "string", ["01/05/2014 0:00:09"]
    )
    assert day_first == [datetime(2014, 5, 1, 0, 0, 9)]
    dates = evaluate(
        times.parse_time("x", "yyyy.M.d"),
        "string",
        ["2016.2.29", "2015.2.29", "2016x2x1"],
    )
    assert dates == [datetime(2016, 2, 29), None, None]


@pytest.mark.parametrize(
    ("pattern", "texts"),
    [
        # These timestamps are deliberately invalid.
        (
            SCADA_TIME_FORMAT,
            [
                None,
                "",
                "1/2/15 3:04",
                "13/1/2015 3:04",
                "1/2/2015 24:00",
                "1/2/2015 3:4",
            ],
        ),
        (
            SCADA_TIME_FORMAT,
            [
                " 1/2/2015 3:04",
                "1/2/2015 3:04\n",
                "1/2/2015 3:04:00",
                "2015-01-02 03:04",
            ],
        ),
        (
            SCADA_TIME_FORMAT,
            ["0/2/2015 3:04", "1/0/2015 3:04", "1/2/0000 3:04", "１/2/2015 3:04"],
        ),
        (
            FAULT_TIME_FORMAT,
            ["2015-1-02 03:04:05", "2015-01-02 03:04:60", "2015-01-02T03:04:05"],
        ),
    ],
)
def test_parse_time_returns_null_for_malformed_or_invalid_timestamps(
    evaluate, pattern, texts
):
    assert set(evaluate(times.parse_time("x", pattern), "string", texts)) == {None}


@pytest.mark.parametrize("pattern", ["yy/M/d", "H:mm"])
def test_parse_time_rejects_unsupported_patterns(spark, pattern):
    with pytest.raises(ValueError, match="pattern"):
        times.parse_time("x", pattern)


@pytest.mark.parametrize("day", ["2014-06-01", "1969-06-01", "9999-06-01"])
def test_round_time_rounds_half_to_even(evaluate, day):
    inputs = [
        at(time_str, day)
        for time_str in ("00:05", "00:15", "00:25", "00:25:01", "00:14:59")
    ]
    expected = [
        at(time_str, day) for time_str in ("00:00", "00:20", "00:20", "00:30", "00:10")
    ]
    assert (
        evaluate(times.round_time("x", 10 * MINUTE), "timestamp_ntz", inputs)
        == expected
    )


def test_time_functions_ignore_dst_gap_in_session_time_zone(evaluate):
    timestamps = [datetime(2014, 3, 9, 2, 25, 0, 1)]
    assert evaluate(
        times.round_time("x", 10 * MINUTE), "timestamp_ntz", timestamps
    ) == [at("02:30", "2014-03-09")]
    assert evaluate(times.floor_time("x", HOUR), "timestamp_ntz", timestamps) == [
        at("02:00", "2014-03-09")
    ]
    assert evaluate(times.format_time("x"), "timestamp_ntz", timestamps) == [
        "2014-03-09 02:25:00"
    ]
    assert evaluate(times.to_epoch_ns("x"), "timestamp_ntz", timestamps) == [
        1_394_331_900_000_001_000
    ]


def test_epoch_ns_round_trips_or_returns_null_on_overflow(evaluate):
    timestamps = [
        datetime(1969, 12, 31, 23, 59, 59, 999_999),
        at("12:00:05"),
        datetime(2300, 1, 1),
    ]
    round_trip = times.from_epoch_ns(times.to_epoch_ns("x"))
    assert evaluate(round_trip, "timestamp_ntz", timestamps) == [*timestamps[:2], None]


def test_durations_and_tick_counts(evaluate):
    noon = times.time_literal(at("12:00"))
    timestamps = [at("12:01:30"), at("11:59:55")]
    assert evaluate(times.seconds_between(noon, "x"), "timestamp_ntz", timestamps) == [
        90,
        -5,
    ]
    assert evaluate(times.minutes_between(noon, "x"), "timestamp_ntz", timestamps) == [
        1.5,
        -5 / 60,
    ]
    assert evaluate(
        times.count_ticks(noon, "x", 10 * SECOND), "timestamp_ntz", timestamps
    ) == [10, 0]
    assert evaluate(
        times.count_ticks("x", noon, 10 * SECOND), "timestamp_ntz", timestamps
    ) == [0, 1]


def test_wrap_to_int8_wraps_on_overflow(evaluate):
    inputs = [127, 128, 200, 604, -129, 2**63 - 1, None]
    assert evaluate(values.wrap_to_int8("x"), "bigint", inputs) == [
        127,
        -128,
        -56,
        92,
        127,
        -1,
        None,
    ]


def test_normalize_sensor_name_strips_only_dots_and_colons(evaluate):
    normalized = evaluate(
        values.normalize_sensor_name("x"), "string", ["WEC: ava. windspeed", "Öl (°C)"]
    )
    assert normalized == ["wec_ava_windspeed", "öl_(°c)"]


def test_code_pattern_allows_case_sensitive_partial_matches(evaluate):
    codes_per_tick = [["F10"], ["f1"], ["F2", "F1"]]
    assert evaluate(
        values.matches_code_pattern("x", "F1"), "array<string>", codes_per_tick
    ) == [True, False, True]


def test_nan_and_null_both_count_as_missing(evaluate):
    inputs = [1.5, float("nan"), None]
    assert evaluate(values.nan_to_null("x"), "double", inputs) == [1.5, None, None]
    assert evaluate(values.is_complete(["x"]), "double", inputs) == [True, False, False]
    assert evaluate(values.flag(F.col("x") < 2), "double", inputs) == [1, 0, 0]
