"""Streaming jobs on the fault log: track episodes and join faults to the preceding telemetry."""

from collections.abc import Sequence
from datetime import date, datetime, time, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rotorwatch.operators.episodes import (
    END,
    START,
    aggregate_bursts,
    merge_into_episodes,
)
from rotorwatch.operators.joins import join_intervals
from rotorwatch.operators.rows import keep_first
from rotorwatch.operators.timeline import TICK
from rotorwatch.plans.faults import round_to_ticks
from rotorwatch.schema import FEATURE_COLUMNS_DDL, FEATURES, TURBINE_ID
from rotorwatch.session import run_concurrently
from rotorwatch.settings import CONTEXT_MARGIN, DAY, EPISODE_RULE, EpisodeRule, Period
from rotorwatch.sources.logs import FAULT_LOG, SCADA_LOG
from rotorwatch.sources.store import READING_KEY
from rotorwatch.sources.tables import TableLayout, collect_distinct_days
from rotorwatch.streaming.runner import read_parquet_stream, start
from rotorwatch.streaming.state import IS_RETIRED, BatchTable, RevisedTable

_EPISODES_LAYOUT = TableLayout(
    "turbine_id bigint, start_ts timestamp_ntz, end_ts timestamp_ntz, messages bigint",
    (TURBINE_ID, START),
    END,
)
_MESSAGES_LAYOUT = TableLayout(
    "line_id bigint, turbine_id bigint, tick timestamp_ntz", ("line_id",), TICK
)

_MATCHES_LAYOUT = TableLayout(
    f"turbine_id bigint, fault_tick timestamp_ntz, ts timestamp_ntz, {FEATURE_COLUMNS_DDL}",
    (TURBINE_ID, "fault_tick", "ts"),
    "fault_tick",
)
_READINGS_LAYOUT = TableLayout(
    f"turbine_id bigint, ts timestamp_ntz, {FEATURE_COLUMNS_DDL}",
    (TURBINE_ID, "ts"),
    "ts",
)
_TICKS_LAYOUT = TableLayout(
    "turbine_id bigint, tick timestamp_ntz", (TURBINE_ID, TICK), TICK
)


def episode_table(spark: SparkSession, path: str) -> RevisedTable:
    """Return the output table of `track_episodes`."""
    return RevisedTable(spark, path, _EPISODES_LAYOUT)


def track_episodes(
    spark: SparkSession,
    source_path: str,
    table_path: str,
    progress_path: str,
    every: timedelta | None = None,
    tick: timedelta = EPISODE_RULE.tick,
    gap: timedelta = EPISODE_RULE.gap,
) -> StreamingQuery:
    """Maintain a table of fault episodes. A late message can extend an episode or merge two."""
    rule = EpisodeRule(tick, gap)
    stream = read_parquet_stream(spark, source_path, FAULT_LOG.schema)
    episodes = episode_table(spark, table_path).create()
    seen_messages = BatchTable(spark, f"{progress_path}/messages", _MESSAGES_LAYOUT)

    def process_batch(lines: DataFrame, batch_id: int) -> None:
        messages = round_to_ticks(FAULT_LOG.valid(lines), rule).select(
            seen_messages.columns
        )
        days = collect_distinct_days(messages, TICK)
        new_messages = seen_messages.admit(batch_id, messages.distinct(), days)
        # An episode that ended more than `gap` before the earliest message cannot change.
        earliest_day = min(_days_within_margin(days, gap), default=date.max)
        lookback = Period(datetime.combine(earliest_day, time.min))
        episodes.write_batch(
            batch_id,
            _merge_episodes(episodes.before(batch_id, lookback), new_messages, gap),
        )

    return start(stream, process_batch, progress_path, every)


def _merge_episodes(
    existing_episodes: DataFrame, new_messages: DataFrame, gap: timedelta
) -> DataFrame:
    """Merge new messages into existing episodes, emitting tombstones for superseded start times."""
    intervals = aggregate_bursts(
        new_messages, [TURBINE_ID], TICK, gap, F.count("*").alias("messages")
    ).unionByName(
        existing_episodes.withColumn("stored_start", F.col(START)),
        allowMissingColumns=True,
    )
    changed_episodes = merge_into_episodes(
        intervals,
        [TURBINE_ID],
        gap,
        F.sum("messages").alias("messages"),
        F.collect_list("stored_start").alias("stored_starts"),
        F.bool_or(F.isnull("stored_start")).alias("has_changed"),
    ).where("has_changed")
    return (
        changed_episodes.withColumnRenamed(START, "new_start")
        .withColumn(
            START, F.explode(F.array_union(F.array("new_start"), "stored_starts"))
        )
        .withColumn(IS_RETIRED, F.col(START) != F.col("new_start"))
    )


def match_table(spark: SparkSession, path: str) -> BatchTable:
    """Return the output table of `match_readings`."""
    return BatchTable(spark, path, _MATCHES_LAYOUT)


def match_readings(
    spark: SparkSession,
    scada_source_path: str,
    fault_source_path: str,
    table_path: str,
    progress_path: str,
    every: timedelta | None = None,
    margin: timedelta = CONTEXT_MARGIN,
) -> StreamingQuery:
    """Join each fault tick to its turbine's readings within the preceding `margin`.

    Either side may arrive first, with no limit on the delay. A match is written by the first batch
    in which both sides are available.
    """
    scada_stream = read_parquet_stream(spark, scada_source_path, SCADA_LOG.schema)
    fault_stream = read_parquet_stream(spark, fault_source_path, FAULT_LOG.schema)
    telemetry = SCADA_LOG.valid(scada_stream).select("line_id", *READING_KEY, *FEATURES)
    fault_ticks = round_to_ticks(FAULT_LOG.valid(fault_stream)).select(TURBINE_ID, TICK)
    combined_stream = telemetry.unionByName(fault_ticks, allowMissingColumns=True)
    matches = match_table(spark, table_path).create()
    reading_state = BatchTable(spark, f"{progress_path}/readings", _READINGS_LAYOUT)
    tick_state = BatchTable(spark, f"{progress_path}/ticks", _TICKS_LAYOUT)

    def join_to_ticks(readings: DataFrame, ticks: DataFrame) -> DataFrame:
        intervals = ticks.withColumns({START: F.col(TICK), END: F.col(TICK)})
        joined = join_intervals(readings, intervals, [TURBINE_ID], "ts", before=margin)
        return joined.withColumnRenamed(TICK, "fault_tick").select(matches.columns)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        days = collect_distinct_days(batch_df.withColumn("ts", F.coalesce("ts", TICK)))
        batch_readings = keep_first(
            batch_df.where(F.isnull(TICK)), READING_KEY, ["line_id"]
        )
        batch_ticks = (
            batch_df.where(F.isnotnull(TICK)).select(tick_state.columns).distinct()
        )
        insert_readings = partial(reading_state.admit, batch_id, batch_readings, days)
        insert_ticks = partial(tick_state.admit, batch_id, batch_ticks, days)
        new_readings, new_ticks = run_concurrently(
            spark, [insert_readings, insert_ticks]
        )

        join_days = _days_within_margin(days, margin)
        join_new_ticks = partial(
            join_to_ticks, reading_state.before(batch_id + 1, join_days), new_ticks
        )
        join_old_ticks = partial(
            join_to_ticks, new_readings, tick_state.before(batch_id, join_days)
        )
        new_tick_matches, old_tick_matches = run_concurrently(
            spark, [join_new_ticks, join_old_ticks]
        )
        matches.write_batch(batch_id, new_tick_matches.union(old_tick_matches))

    return start(combined_stream, process_batch, progress_path, every)


def _days_within_margin(days: Sequence[date], margin: timedelta) -> list[date]:
    """Return calendar days covering every timestamp within `margin` of any of `days`."""
    margin_days = margin // DAY + 1
    ordinals = {
        day.toordinal() + offset
        for day in days
        for offset in range(-margin_days, margin_days + 1)
    }
    return [
        date.fromordinal(ordinal)
        for ordinal in ordinals
        if 1 <= ordinal <= date.max.toordinal()
    ]
