"""Labelled examples for model training and evaluation."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rotorwatch.functions.times import count_ticks, interval, time_literal
from rotorwatch.functions.values import flag
from rotorwatch.operators.episodes import END, EPISODE, START
from rotorwatch.operators.joins import join_intervals
from rotorwatch.operators.rows import keep_first, filter_observed, filter_to_period
from rotorwatch.operators.timeline import FIRST_TICK, LAST_TICK, TICK
from rotorwatch.plans import alignment
from rotorwatch.plans.alignment import READING_TS, reading_columns
from rotorwatch.plans.faults import label_faults
from rotorwatch.plans.status import attach_status
from rotorwatch.schema import (
    CLOCK_SENSOR,
    FEATURES,
    HAS_MISSING,
    OPERATING_FEATURES,
    TURBINE_ID,
    get_sensor_columns,
)
from rotorwatch.session import materialize
from rotorwatch.settings import (
    CONTEXT_MARGIN,
    DAY,
    EPISODE_RULE,
    TRAINING_GRID,
    TRAINING_PERIOD,
    EpisodeRule,
    Grid,
    Period,
)

# Operating state names for main status 0, main status 1, and all other codes.
STATE_NAMES = ("producing", "waiting", "other")


def _period_with_boundary_rows(readings: DataFrame, period: Period) -> DataFrame:
    """Return the readings in `period`, plus one aggregated row per turbine on each side of it.

    Earlier readings are only needed to seed the forward fill, and later ones to close the last
    span. The log is materialized so it is parsed once, however often the result is read.
    """
    parsed = materialize(readings)
    is_before_period = F.col("ts") < time_literal(period.start)
    sort_key = F.struct("ts", "line_id")
    last_known_values = [
        F.max_by(sensor, F.when(F.isnotnull(sensor), sort_key)).alias(sensor)
        for sensor in get_sensor_columns(readings)
    ]
    boundary_ts = F.when(F.col("is_earlier"), F.max("ts")).otherwise(F.min("ts"))
    boundary_rows = (
        parsed.where(is_before_period | (F.col("ts") > time_literal(period.end)))
        .withColumn("is_earlier", is_before_period)
        .groupBy(TURBINE_ID, "is_earlier")
        .agg(
            boundary_ts.alias("ts"),
            F.max("line_id").alias("line_id"),
            *last_known_values,
        )
    )
    return filter_to_period(parsed, period).unionByName(
        materialize(boundary_rows.drop("is_earlier"))
    )


def _training_spans(
    readings: DataFrame,
    faults: DataFrame,
    period: Period,
    grid: Grid,
    rule: EpisodeRule,
) -> DataFrame:
    """Build the observed reading spans in `period` and attach their fault episodes.

    The period filter runs after the forward fill, since earlier readings supply missing values.
    """
    spans = alignment.reading_spans(_period_with_boundary_rows(readings, period), grid)
    observed_spans = filter_to_period(filter_observed(spans), period, READING_TS)
    bucket_end = F.col(FIRST_TICK) + interval(grid.bucket - grid.step)
    clipped_spans = observed_spans.withColumn(LAST_TICK, F.least(LAST_TICK, bucket_end))
    return alignment.attach_episodes(clipped_spans, faults, grid, rule)


def training_set(
    readings: DataFrame,
    faults: DataFrame,
    period: Period = TRAINING_PERIOD,
    grid: Grid = TRAINING_GRID,
    rule: EpisodeRule = EPISODE_RULE,
) -> DataFrame:
    """Return the labelled ticks that correspond to an observed reading in `period`."""
    ticks = alignment.labelled_ticks(
        _training_spans(readings, faults, period, grid, rule), grid
    )
    return ticks.select(
        "line_id",
        TICK,
        TURBINE_ID,
        *reading_columns(readings),
        HAS_MISSING,
        "is_fault",
        EPISODE,
    )


def training_readings(
    readings: DataFrame,
    faults: DataFrame,
    period: Period = TRAINING_PERIOD,
    grid: Grid = TRAINING_GRID,
    rule: EpisodeRule = EPISODE_RULE,
    features: Sequence[str] = FEATURES,
) -> DataFrame:
    """Return the training set's complete readings with their `ticks` and `fault_ticks` counts.

    All ticks of a reading share the same features, so the two counts replace up to 60 rows without
    losing information. They are computed from the span bounds, without exploding it into ticks.
    """
    overlap_ticks = count_ticks(
        F.greatest(FIRST_TICK, START), F.least(LAST_TICK, END), grid.step
    )
    projected = readings.select(
        *dict.fromkeys(["line_id", TURBINE_ID, "ts", CLOCK_SENSOR, *features])
    )
    return (
        _training_spans(projected, faults, period, grid, rule)
        .dropna(subset=[*features, HAS_MISSING])
        .select(
            "line_id",
            TURBINE_ID,
            *features,
            HAS_MISSING,
            count_ticks(FIRST_TICK, LAST_TICK, grid.step).alias("ticks"),
            F.when(F.isnull(EPISODE), 0).otherwise(overlap_ticks).alias("fault_ticks"),
        )
    )


def weighted_examples(readings_with_counts: DataFrame) -> DataFrame:
    """Convert `training_readings` into one example per reading and label, weighted by tick count."""
    weights = F.array(F.col("ticks") - F.col("fault_ticks"), "fault_ticks")
    examples = readings_with_counts.select(
        "*", F.posexplode(weights).alias("is_fault", "weight")
    )
    return examples.where(F.col("weight") > 0)


def complete_readings(readings: DataFrame, features: Sequence[str]) -> DataFrame:
    """Deduplicate readings by turbine and timestamp, keeping the first log line.

    Rows missing any of `features` are then dropped rather than imputed.
    """
    projected = readings.select("line_id", TURBINE_ID, "ts", *features)
    return keep_first(projected, [TURBINE_ID, "ts"], ["line_id"]).dropna(
        subset=features
    )


def fault_examples(readings: DataFrame, episodes: DataFrame) -> DataFrame:
    """Label each complete reading by whether its timestamp falls within an episode."""
    return label_faults(complete_readings(readings, FEATURES).drop("line_id"), episodes)


def warning_examples(
    readings: DataFrame, episodes: DataFrame, horizon: timedelta = CONTEXT_MARGIN
) -> DataFrame:
    """Return complete readings outside episodes; set `fault_ahead` if one starts within `horizon`."""
    complete = complete_readings(readings, FEATURES).drop("line_id")
    # There are few episodes per day, so use daily slots instead of replicating intervals per hour.
    joined = join_intervals(
        complete, episodes, [TURBINE_ID], "ts", "left", before=horizon, slot=DAY
    )
    # A horizon longer than the episode gap can match several episodes; keep the earliest.
    earliest_matches = joined.groupBy(complete.columns).agg(F.min(START).alias(START))
    fault_free = earliest_matches.where(F.isnull(START) | (F.col("ts") < F.col(START)))
    return fault_free.withColumn("fault_ahead", flag(F.isnotnull(START))).drop(START)


def state_examples(readings: DataFrame, statuses: DataFrame) -> DataFrame:
    """Label each complete reading with its operating state as `actual_class`, null if unknown."""
    complete = materialize(complete_readings(readings, OPERATING_FEATURES))
    code = F.col("main_status")
    state = F.when(code.isin(0, 1), code).when(
        F.isnotnull(code), STATE_NAMES.index("other")
    )
    return attach_status(complete, statuses).select(
        TURBINE_ID, "ts", *OPERATING_FEATURES, state.alias("actual_class")
    )


def balance_classes(examples: DataFrame, label_col: str, num_classes: int) -> DataFrame:
    """Add a `weight` that gives every class the same total weight. Labels must be zero-based."""
    class_counts = examples.agg(
        *(F.count_if(F.col(label_col) == label) for label in range(num_classes))
    ).first()
    class_weights = [
        sum(class_counts) / num_classes / max(count, 1) for count in class_counts
    ]
    return examples.withColumn("weight", F.get(F.lit(class_weights), F.col(label_col)))
