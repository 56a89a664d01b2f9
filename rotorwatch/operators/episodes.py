"""Sessionization of events into episodes: runs of events separated by at most a given gap.

Time is divided into buckets as wide as the gap. Two events in one bucket cannot be further apart
than the gap, so each bucket belongs to a single episode and can be pre-aggregated to its bounds
before any shuffle. With a six-hour gap, the window that assigns episode IDs then processes at most
four rows per series per day, regardless of event volume. This also holds for `keys=[]`.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rotorwatch.functions.times import interval, seconds_between, time_bucket_index

EPISODE = "episode_id"
START = "start_ts"
END = "end_ts"
_TIME_BUCKET = "_slot"


def aggregate_bursts(
    events_df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    gap: timedelta,
    *aggregates: Column
) -> DataFrame:
    """Aggregate events by key and time bucket into `start_ts`, `end_ts` and any `aggregates`."""
    return events_df.groupBy(
        *keys, time_bucket_index(time_col, gap).alias(_TIME_BUCKET)
    ).agg(F.min(time_col).alias(START), F.max(time_col).alias(END), *aggregates)


def assign_episode_ids(
    intervals_df: DataFrame, keys: Sequence[str], gap: timedelta
) -> DataFrame:
    """Add a zero-based `episode_id` to bursts or other intervals, which may overlap.

    An interval begins a new episode if it starts more than `gap` after `previous_end_ts`, the
    latest end among the preceding intervals.
    """
    window = Window.partitionBy(*keys).orderBy(START, END)
    previous_end = F.max(END).over(window.rowsBetween(Window.unboundedPreceding, -1))
    is_new_episode = F.col(START) > F.col("previous_end_ts") + interval(gap)
    return intervals_df.withColumn("previous_end_ts", previous_end).withColumn(
        EPISODE, F.count_if(is_new_episode).over(window)
    )


def merge_into_episodes(
    intervals_df: DataFrame, keys: Sequence[str], gap: timedelta, *aggregates: Column
) -> DataFrame:
    """Merge bursts into one row per episode, with its bounds and any additional aggregates."""
    return (
        assign_episode_ids(intervals_df, keys, gap)
        .groupBy(*keys, EPISODE)
        .agg(F.min(START).alias(START), F.max(END).alias(END), *aggregates)
    )


def episode_bounds(
    events_df: DataFrame, keys: Sequence[str], time_col: str, gap: timedelta
) -> DataFrame:
    """Return each episode's `episode_id`, `start_ts` and `end_ts`."""
    return merge_into_episodes(
        aggregate_bursts(events_df, keys, time_col, gap), keys, gap
    )


def sessionize(
    events_df: DataFrame, keys: Sequence[str], time_col: str, gap: timedelta
) -> DataFrame:
    """Add `episode_id`, the episode's bounds and `seconds_since_previous` to each event.

    Deduplicate events to one row per tick first, so that `gap` bounds the row count of a bucket.
    """
    episode_window = Window.partitionBy(*keys, EPISODE)
    buckets_df = assign_episode_ids(
        aggregate_bursts(events_df, keys, time_col, gap), keys, gap
    ).withColumns(
        {START: F.min(START).over(episode_window), END: F.max(END).over(episode_window)}
    )
    previous_ts = F.lag(time_col).over(
        Window.partitionBy(*keys, _TIME_BUCKET).orderBy(time_col)
    )
    return (
        events_df.withColumn(_TIME_BUCKET, time_bucket_index(time_col, gap))
        .withColumn("_before", previous_ts)
        .join(buckets_df, [*keys, _TIME_BUCKET], "left")
        .select(
            *events_df.columns,
            seconds_between(F.coalesce("_before", "previous_end_ts"), time_col).alias(
                "seconds_since_previous"
            ),
            EPISODE,
            START,
            END,
        )
    )
