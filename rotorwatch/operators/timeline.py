"""Resampling of time series onto regular time grids.

Upsampling produces up to 120 ticks per source row, so timelines are stored as *spans*: rows valid
from `first_tick` to `last_tick`, inclusive. Fills, joins and sorts all run on spans, and
`expand_spans` explodes them as the last step, so the individual ticks are never shuffled.
"""

from collections.abc import Mapping, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rotorwatch.functions.times import floor_time, interval
from rotorwatch.operators.rows import null_unless
from rotorwatch.operators.series import (
    RunningAggregate,
    Series,
    lead,
    last_non_null,
    series_max,
)
from rotorwatch.session import get_parallelism, stored
from rotorwatch.settings import DAY

TICK = "tick"
FIRST_TICK = "first_tick"
LAST_TICK = "last_tick"

# Long spans are split into chunks of at most this many ticks before repartitioning, to limit skew.
_TICKS_PER_CHUNK = 360


def time_bounds(df: DataFrame, keys: Sequence[str], time_col: str = TICK) -> DataFrame:
    """Return one span per series, from its earliest to its latest timestamp."""
    return df.groupBy(*keys).agg(
        F.min(time_col).alias(FIRST_TICK), F.max(time_col).alias(LAST_TICK)
    )


def split_spans(
    spans: DataFrame, chunk_size: timedelta, step: timedelta, chunk_col: str
) -> DataFrame:
    """Split spans at multiples of `chunk_size`, storing each chunk's lower bound in `chunk_col`."""
    if chunk_size <= DAY / 2:
        # Split into roughly daily chunks first to keep the arrays small, even for multi-year spans.
        spans = split_spans(spans, chunk_size * (DAY // chunk_size), step, chunk_col)
    chunk_starts = F.sequence(
        floor_time(FIRST_TICK, chunk_size), F.col(LAST_TICK), interval(chunk_size)
    )
    return spans.withColumn(chunk_col, F.explode(chunk_starts)).withColumns(
        {
            FIRST_TICK: F.greatest(FIRST_TICK, chunk_col),
            LAST_TICK: F.least(
                LAST_TICK, F.col(chunk_col) + interval(chunk_size - step)
            ),
        }
    )


def expand_spans(
    spans: DataFrame,
    step: timedelta,
    ordered_by: Sequence[str] | None = None,
    num_partitions: int = 1,
) -> DataFrame:
    """Explode short spans into one row per tick.

    Spans are first repartitioned across the cluster, into at least `num_partitions` partitions,
    because Spark sizes tasks by input bytes and cannot anticipate the row explosion. With
    `ordered_by`, the output is sorted by those keys and by time, within and across partitions.
    """
    num_partitions = max(num_partitions, get_parallelism(spans.sparkSession))
    if ordered_by is None:
        repartitioned = spans.repartition(num_partitions)
    else:
        # The remaining columns break ties, so even one skewed tick can be split across partitions.
        sort_cols = dict.fromkeys([*ordered_by, FIRST_TICK, LAST_TICK, *spans.columns])
        repartitioned = spans.repartitionByRange(
            num_partitions, *sort_cols
        ).sortWithinPartitions(*sort_cols)
    ticks = F.sequence(FIRST_TICK, LAST_TICK, interval(step))
    return repartitioned.withColumn(TICK, F.explode(ticks)).drop(FIRST_TICK, LAST_TICK)


def time_grid(
    spans: DataFrame,
    step: timedelta,
    ordered_by: Sequence[str] | None = None,
    num_partitions: int = 1,
) -> DataFrame:
    """Explode spans of any length into one row per tick."""
    chunks = split_spans(spans, step * _TICKS_PER_CHUNK, step, "_piece").drop("_piece")
    return expand_spans(chunks, step, ordered_by, num_partitions)


def find_gaps(ticks: DataFrame, keys: Sequence[str], step: timedelta) -> DataFrame:
    """Return one span for each run of consecutive missing ticks in a series."""
    distinct_ticks = ticks.select(*keys, TICK).distinct()
    return (
        Series.by_day(distinct_ticks, keys, TICK)
        .with_columns({"_next": lead(TICK)})
        .select(
            *keys,
            (F.col(TICK) + interval(step)).alias(FIRST_TICK),
            (F.col("_next") - interval(step)).alias(LAST_TICK),
        )
        .where(F.col(FIRST_TICK) <= F.col(LAST_TICK))
    )


def fill_missing_ticks(
    df: DataFrame, keys: Sequence[str], step: timedelta
) -> DataFrame:
    """Add a row of nulls for each missing tick in a series, without shuffling the existing rows."""
    missing_ticks = time_grid(find_gaps(df, keys, step), step)
    return df.unionByName(missing_ticks, allowMissingColumns=True)


def forward_fill_spans(
    series: Series,
    step: timedelta,
    fill_cols: Sequence[str],
    extra_aggs: Mapping[str, RunningAggregate] | None = None,
) -> DataFrame:
    """Convert rows with a `tick` into spans valid until the next row, forward-filling `fill_cols`.

    The last row of a series spans a single tick, as does a row superseded by another on the same
    tick (flagged `is_replaced`). `extra_aggs` are computed in the same pass.
    """
    fill_aggs = {column: last_non_null(column) for column in fill_cols}
    filled = series.with_columns(
        {**fill_aggs, **(extra_aggs or {}), "_next": lead(TICK)}
    )
    tick, next_tick = F.col(TICK), F.col("_next")
    span_end_exprs = {
        LAST_TICK: F.greatest(tick, next_tick - interval(step)),
        "is_replaced": tick.eqNullSafe(next_tick),
    }
    return (
        filled.withColumns(span_end_exprs)
        .withColumnRenamed(TICK, FIRST_TICK)
        .drop("_next")
    )


def changes_to_spans(
    changes: DataFrame, keys: Sequence[str], step: timedelta
) -> DataFrame:
    """Convert changes into forward-filled spans. Expects at most one row per series and `tick`."""
    value_cols = [column for column in changes.columns if column not in (*keys, TICK)]
    return forward_fill_spans(
        Series.by_day(changes, keys, TICK), step, value_cols
    ).drop("is_replaced")


def upsample(changes: DataFrame, keys: Sequence[str], step: timedelta) -> DataFrame:
    """Upsample each series to every tick from its first to its last change, forward-filling values."""
    return time_grid(changes_to_spans(changes, keys, step), step).select(
        changes.columns
    )


def join_timelines(
    events: DataFrame,
    changes: DataFrame,
    keys: Sequence[str],
    event_order_by: Sequence[str],
    step: timedelta,
) -> DataFrame:
    """Return the full outer join of two timelines as spans, without expanding either side.

    Both inputs have a `tick` column and are forward-filled up to their own last tick; outside that
    range their columns are null. `changes` has at most one row per tick. `events` may have several,
    sorted by `event_order_by`: all are emitted on that tick, and the last one is carried forward.
    """
    event_cols = [column for column in events.columns if column not in (*keys, TICK)]
    change_cols = [column for column in changes.columns if column not in (*keys, TICK)]
    unioned = events.withColumn("_event_tick", F.col(TICK)).unionByName(
        changes.withColumn("_change_tick", F.col(TICK)), allowMissingColumns=True
    )

    # Nulls sort first, so a change takes effect before any events on the same tick.
    spans = forward_fill_spans(
        Series.balanced(stored(unioned), keys, [TICK, *event_order_by]),
        step,
        [*event_cols, *change_cols],
        {
            "_latest_event": last_non_null("_event_tick"),
            "_final_event": series_max("_event_tick"),
            "_latest_change": last_non_null("_change_tick"),
            "_final_change": series_max("_change_tick"),
        },
    ).where(F.isnotnull("_event_tick") | ~F.col("is_replaced"))

    # Split spans that start on either side's final tick, as that side is null from the next tick on.
    first_tick = F.col(FIRST_TICK)
    starts_on_final_tick = first_tick.isin(
        F.col("_final_event"), F.col("_final_change")
    )
    spans = _split_first_tick(spans, starts_on_final_tick, step)
    in_event_range = first_tick.between(F.col("_latest_event"), F.col("_final_event"))
    in_change_range = first_tick.between(
        F.col("_latest_change"), F.col("_final_change")
    )
    spans = null_unless(spans, in_event_range, event_cols)
    spans = null_unless(spans, in_change_range, change_cols)
    return spans.where(in_event_range | in_change_range).select(
        *keys, FIRST_TICK, LAST_TICK, *event_cols, *change_cols
    )


def _split_first_tick(
    spans: DataFrame, condition: Column, step: timedelta
) -> DataFrame:
    """Split each span matching `condition` into its first tick and the remainder."""
    first_tick = F.col(FIRST_TICK)
    last_tick = F.col(LAST_TICK)
    is_remainder = F.col("_is_rest")
    should_split = F.coalesce(condition & (first_tick < last_tick), F.lit(False))
    return (
        spans.withColumn(
            "_is_rest", F.explode(F.array_distinct(F.array(F.lit(False), should_split)))
        )
        .withColumns(
            {
                FIRST_TICK: F.when(is_remainder, first_tick + interval(step)).otherwise(
                    first_tick
                ),
                LAST_TICK: F.when(should_split & ~is_remainder, first_tick).otherwise(
                    last_tick
                ),
            }
        )
        .drop("_is_rest")
    )
