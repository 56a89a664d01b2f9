"""Durations, intervals and timelines derived from the status log."""

from datetime import timedelta
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rotorwatch.functions.times import round_time, seconds_between, to_epoch_ns
from rotorwatch.functions.values import wrap_to_int8
from rotorwatch.operators.joins import join_as_of
from rotorwatch.operators.rows import distinct_values, keep_last
from rotorwatch.operators.series import Series, lead
from rotorwatch.operators.timeline import (
    FIRST_TICK,
    LAST_TICK,
    TICK,
    split_spans,
    upsample,
)
from rotorwatch.operators.windows import compress_runs, add_row_number, state_durations
from rotorwatch.schema import TURBINE_ID
from rotorwatch.session import materialize
from rotorwatch.settings import DAY, QUANTILE_ACCURACY

CODE_COLUMNS = ("main_status", "sub_status")
RECORD_ID = "status_record_id"


def add_record_ids(statuses: DataFrame) -> DataFrame:
    """Add `status_record_id`, a zero-based row number per turbine in file order."""
    numbered = add_row_number(statuses, [TURBINE_ID], ["line_id"], RECORD_ID)
    return numbered.select(
        "line_id", TURBINE_ID, "ts", RECORD_ID, *CODE_COLUMNS, "status_text"
    )


def status_changes(
    statuses: DataFrame, step: timedelta, *extra_columns: str
) -> DataFrame:
    """Return the last logged status codes for each turbine and tick that has a message."""
    with_ticks = statuses.withColumn(TICK, round_time("ts", step))
    required_columns = dict.fromkeys(
        [TURBINE_ID, TICK, "line_id", *CODE_COLUMNS, *extra_columns]
    )
    latest = keep_last(
        with_ticks.select(*required_columns), [TURBINE_ID, TICK], ["line_id"]
    )
    return latest.select(TURBINE_ID, TICK, *CODE_COLUMNS, *extra_columns)


def numbered_status_changes(statuses: DataFrame, step: timedelta) -> DataFrame:
    """Return `status_changes` with record ids, materialized so the ids are computed only once."""
    return materialize(status_changes(add_record_ids(statuses), step, RECORD_ID))


def status_timeline(statuses: DataFrame, step: timedelta) -> DataFrame:
    """Forward-fill the status codes and record id to every tick."""
    return upsample(numbered_status_changes(statuses, step), [TURBINE_ID], step)


def legacy_codes(statuses: DataFrame, step: timedelta) -> DataFrame:
    """Encode status changes as epoch nanoseconds and int8 values; `wrapped` flags overflow."""
    int8_columns = {
        "main_status_8": "main_status",
        "sub_status_8": "sub_status",
        "record_id_8": RECORD_ID,
    }
    overflow_flags = [
        ~wrap_to_int8(column).eqNullSafe(F.col(column))
        for column in int8_columns.values()
    ]
    return status_changes(add_record_ids(statuses), step, "line_id", RECORD_ID).select(
        TURBINE_ID,
        to_epoch_ns(TICK).alias("tick_ns"),
        "line_id",
        *(wrap_to_int8(column).alias(name) for name, column in int8_columns.items()),
        reduce(or_, overflow_flags).alias("wrapped"),
    )


def status_durations(statuses: DataFrame) -> DataFrame:
    """Return each message with its record id and the time until the next message in file order."""
    return state_durations(statuses, [TURBINE_ID], ["line_id"]).select(
        "line_id",
        TURBINE_ID,
        "ts",
        F.col("record_id").alias(RECORD_ID),
        *CODE_COLUMNS,
        "duration_seconds",
        "duration_minutes",
    )


def duration_quantiles(statuses: DataFrame) -> DataFrame:
    """Compute approximate duration quantiles per main status.

    Negative durations are caused by late-arriving lines and are excluded.
    """
    percentiles = {"p50_seconds": 0.5, "p90_seconds": 0.9, "p99_seconds": 0.99}
    estimates = F.percentile_approx(
        "duration_seconds", list(percentiles.values()), QUANTILE_ACCURACY
    )
    return (
        status_durations(statuses)
        .where((F.col("duration_seconds") >= 0) & F.isnotnull("main_status"))
        .groupBy("main_status")
        .agg(
            F.count("*").alias("records"),
            *(estimates[index].alias(name) for index, name in enumerate(percentiles)),
        )
    )


def texts(statuses: DataFrame) -> DataFrame:
    """Return distinct status texts in order of first appearance, treating empty text as null."""
    messages = statuses.withColumn("status_text", F.nullif("status_text", F.lit("")))
    return distinct_values(messages, "status_text", "line_id").select(
        "first_seen_no",
        "status_text",
        F.col("first_seen").alias("first_line_id"),
        F.col("occurrences").alias("messages"),
    )


def _deduplicate_by_second(statuses: DataFrame) -> DataFrame:
    codes = statuses.select(TURBINE_ID, "ts", "line_id", *CODE_COLUMNS)
    return keep_last(codes, [TURBINE_ID, "ts"], ["line_id"]).drop("line_id")


def status_intervals(statuses: DataFrame) -> DataFrame:
    """Return the intervals during which both of a turbine's status codes were unchanged."""
    return compress_runs(_deduplicate_by_second(statuses), [TURBINE_ID], CODE_COLUMNS)


def daily_status_durations(statuses: DataFrame) -> DataFrame:
    """Return the seconds and share of time spent in each main status per turbine and day."""
    valid_statuses = _deduplicate_by_second(statuses.where(F.isnotnull("main_status")))
    spans = (
        Series.by_day(valid_statuses, [TURBINE_ID], "ts")
        .with_columns({LAST_TICK: lead("ts")})
        .where(F.isnotnull(LAST_TICK))
        .withColumnRenamed("ts", FIRST_TICK)
    )
    daily_total = F.sum("status_seconds").over(
        Window.partitionBy(TURBINE_ID, "status_date")
    )
    return (
        # With a step of zero, each segment ends exactly at the midnight where the next one starts.
        split_spans(spans, DAY, timedelta(0), "midnight")
        .groupBy(TURBINE_ID, F.to_date("midnight").alias("status_date"), "main_status")
        .agg(F.sum(seconds_between(FIRST_TICK, LAST_TICK)).alias("status_seconds"))
        .where(F.col("status_seconds") > 0)
        .withColumn("share", F.col("status_seconds") / daily_total)
    )


def attach_status(readings: DataFrame, statuses: DataFrame) -> DataFrame:
    """As-of join each reading to the latest status message and add that message's age."""
    codes = statuses.select(TURBINE_ID, "ts", "line_id", *CODE_COLUMNS)
    return join_as_of(readings, codes, [TURBINE_ID], "ts", "line_id", "status").select(
        *readings.columns,
        F.col("status.line_id").alias("status_line_id"),
        F.col("status.ts").alias("status_ts"),
        "status.main_status",
        "status.sub_status",
        seconds_between("status.ts", "ts").alias("status_age_seconds"),
    )
