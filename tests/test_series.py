"""Tests comparing blockwise series calculations with a standard window over the full series."""

import random
from datetime import timedelta

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from rotorwatch.operators import series, windows
from rotorwatch.operators.series import Series
from rotorwatch.session import create_small_dataframe
from tests.support import assert_same_rows, at, rows

SCHEMA = "unit int, ts timestamp_ntz, line bigint, value bigint"
ROW_COUNT = 6000


@pytest.fixture(scope="module")
def skewed(spark):
    """Skewed data: one unit has half of all rows, and one of its timestamps has a third of all rows."""
    rng = random.Random(1)
    data = []
    for i in range(ROW_COUNT):
        unit = 0 if i % 2 == 0 else rng.randrange(1, 200)
        seconds = 0 if i % 6 in (0, 2) else rng.randrange(-400_000, 400_000)
        value = rng.randrange(-50, 50) if rng.random() < 0.02 else None
        line = rng.randrange(-(2**63), 2**63)
        data.append((unit, at("12:00") + timedelta(seconds=seconds), line, value))
    return create_small_dataframe(spark, data, SCHEMA).repartition(5)


def compute_blocked_columns(blocked_series: Series):
    return blocked_series.with_columns(
        {
            "index": series.row_index(),
            "sum": series.running_sum("value"),
            "total": series.series_sum("value"),
            "record": series.running_max_before("value"),
            "peak": series.series_max("value"),
            "filled": series.last_non_null("value"),
            "before": series.lag("line"),
            "after": series.lead("line"),
        }
    )


def plain(df, keys, order_by):
    partition_window = Window.partitionBy(*keys)
    ordered_window = partition_window.orderBy(*order_by)
    return df.withColumns(
        {
            "index": F.row_number().over(ordered_window).cast("bigint") - 1,
            "sum": F.sum("value").over(ordered_window),
            "total": F.sum("value").over(partition_window),
            "record": F.max("value").over(
                ordered_window.rowsBetween(Window.unboundedPreceding, -1)
            ),
            "peak": F.max("value").over(partition_window),
            "filled": F.last("value", ignorenulls=True).over(ordered_window),
            "before": F.lag("line").over(ordered_window),
            "after": F.lead("line").over(ordered_window),
        }
    ).toArrow()


@pytest.mark.parametrize("keys", [["unit"], []])
@pytest.mark.parametrize("order", [["ts", "line"], ["line"]])
def test_balanced_blocks_match_standard_window_and_have_bounded_size(
    skewed, keys, order
):
    blocked_series = Series.balanced(skewed, keys, order)
    assert_same_rows(
        compute_blocked_columns(blocked_series), plain(skewed, keys, order)
    )
    (max_block_size,) = (
        blocked_series.frame.groupBy(*keys, *blocked_series.blocks)
        .count()
        .agg(F.max("count"))
        .first()
    )
    assert max_block_size <= ROW_COUNT / 12


@pytest.mark.parametrize("keys", [["unit"], []])
def test_day_blocks_match_standard_window(skewed, keys):
    deduplicated = skewed.groupBy(*keys, "ts").agg(
        F.min("line").alias("line"), F.max("value").alias("value")
    )
    assert_same_rows(
        compute_blocked_columns(Series.by_day(deduplicated, keys, "ts")),
        plain(deduplicated, keys, ["ts"]),
    )


def test_unskewed_series_are_not_split(skewed):
    unskewed_df = skewed.where("unit > 0")
    blocked_series = Series.balanced(unskewed_df, ["unit"], ["line"])
    assert (
        blocked_series.frame.select("unit", *blocked_series.blocks).distinct().count()
        == 199
    )
    assert_same_rows(
        compute_blocked_columns(blocked_series), plain(unskewed_df, ["unit"], ["line"])
    )


def test_row_number_orders_values_beyond_double_precision(spark):
    data = [(0, at("00:00"), (-1) ** i * i, 2**62 + i % 5) for i in range(400)]
    df = create_small_dataframe(spark, data, SCHEMA)
    order_by = ["value", "line"]
    numbered = windows.add_row_number(df, ["unit"], order_by, "index")
    assert [index for *_, index in rows(numbered, *order_by, "index")] == list(
        range(400)
    )


def test_empty_series_returns_no_rows(spark):
    assert (
        compute_blocked_columns(
            Series.balanced(create_small_dataframe(spark, [], SCHEMA), ["unit"], ["ts"])
        ).count()
        == 0
    )


def test_durations_follow_file_order_with_out_of_order_timestamps(spark):
    times = ["00:00:01", "00:00:04", "00:00:02", "00:00:32"]
    df = create_small_dataframe(
        spark, [(1, at(time), 10 * n, None) for n, time in enumerate(times)], SCHEMA
    )
    durations = windows.state_durations(df, ["unit"], ["line"])
    assert rows(durations, "record_id", "duration_seconds") == [
        (0, 3),
        (1, -2),
        (2, 30),
        (3, None),
    ]


def test_shifts_values_to_previous_timestamp(spark):
    df = create_small_dataframe(
        spark, [(1, at(f"00:{n}0"), n, n + 1) for n in range(3)], SCHEMA
    )
    shifted = windows.shift_to_previous_timestamp(df, ["unit"], ["line"])
    assert rows(shifted, "ts", "value") == [(at("00:00"), 2), (at("00:10"), 3)]


@pytest.mark.parametrize("offset", [0, 9_990, 9_995, 29_995, 40_000])
def test_pagination_returns_expected_rows_at_small_and_large_offsets(spark, offset):
    df = spark.range(30_000).select((F.col("id") * 7).alias("line")).repartition(3)
    expected = [(i, i * 7) for i in range(offset, min(offset + 10, 30_000))]
    assert rows(windows.page(df, ["line"], offset, 10)) == expected
