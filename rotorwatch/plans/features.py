"""Feature extraction from the sensor store, and the backlog of unscored readings."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rotorwatch.functions.times import format_time, time_literal
from rotorwatch.functions.values import count_nulls
from rotorwatch.operators.joins import join_lookup
from rotorwatch.operators.reshape import to_wide
from rotorwatch.schema import CLOCK_SENSOR, HAS_MISSING, TEXT_SENSORS, TURBINE_ID
from rotorwatch.session import materialize
from rotorwatch.settings import SCORING_ORIGIN


@dataclass(frozen=True)
class ComputedFeature:
    """A feature derived from stored sensors. `compute` takes one column per entry in `sensors`."""

    sensors: tuple[str, ...]
    compute: Callable[..., Column]


ComputedFeatures = Mapping[str, ComputedFeature]

BUILT_IN_FEATURES: ComputedFeatures = {
    HAS_MISSING: ComputedFeature(
        (CLOCK_SENSOR,), lambda clock: F.isnull(clock).cast("int")
    )
}


def _resolve_computed_features(
    features: Sequence[str], computed: ComputedFeatures | None
) -> ComputedFeatures:
    definitions = {**BUILT_IN_FEATURES, **(computed or {})}
    return {name: definitions[name] for name in features if name in definitions}


def source_sensors(
    features: Sequence[str], computed: ComputedFeatures | None = None
) -> list[str]:
    """Return the stored sensors that `features` depend on, in order of first use."""
    definitions = _resolve_computed_features(features, computed)
    dependencies = (
        definitions[name].sensors if name in definitions else (name,)
        for name in features
    )
    return list(dict.fromkeys(sensor for sensors in dependencies for sensor in sensors))


def derive_features(
    readings: DataFrame,
    features: Sequence[str],
    computed: ComputedFeatures | None = None,
) -> DataFrame:
    """Add a column to wide-format readings for each computed feature in `features`."""
    definitions = _resolve_computed_features(features, computed)
    return readings.withColumns(
        {
            name: definition.compute(*map(F.col, definition.sensors))
            for name, definition in definitions.items()
        }
    )


def feature_columns(
    records: DataFrame,
    features: Sequence[str],
    computed: ComputedFeatures | None = None,
    text_sensors: Sequence[str] = TEXT_SENSORS,
) -> DataFrame:
    """Pivot records into one column per feature, with nulls for missing values.

    The result has one row per record of the first source sensor.
    """
    sensors = source_sensors(features, computed)
    has_first_sensor = F.bool_or(F.col("sensor") == sensors[0]).alias("is_anchored")
    readings = to_wide(
        records, [TURBINE_ID, "ts"], sensors, text_sensors, extra=[has_first_sensor]
    )
    filtered = readings.where("is_anchored")
    return derive_features(filtered, features, computed).select(
        TURBINE_ID, "ts", *features
    )


def feature_vectors(
    records: DataFrame,
    features: Sequence[str],
    computed: ComputedFeatures | None = None,
) -> DataFrame:
    """Assemble `feature_columns` into an array in `features` order, with an `is_complete` flag."""
    return feature_columns(records, features, computed).select(
        TURBINE_ID,
        "ts",
        F.array(*features).cast("array<double>").alias("features"),
        (count_nulls(features) == 0).alias("is_complete"),
    )


def latest_prediction_times(predictions: DataFrame) -> DataFrame:
    """Return each turbine's latest prediction timestamp as `scored_until`."""
    return predictions.groupBy(TURBINE_ID).agg(F.max("ts").alias("scored_until"))


def scoring_periods(
    records: DataFrame, predictions: DataFrame, origin: datetime = SCORING_ORIGIN
) -> DataFrame:
    """Return each turbine's period from its latest prediction (or `origin`) to its last clock record.

    `has_work` is true if `period_start` is before `period_end`. `stored_from` is the timestamp of
    the turbine's earliest record.
    """
    record_bounds = records.groupBy(TURBINE_ID).agg(
        F.min("ts").alias("stored_from"),
        F.max(F.when(F.col("sensor") == CLOCK_SENSOR, F.col("ts"))).alias("period_end"),
    )
    period_start = F.coalesce("scored_until", time_literal(origin))
    return record_bounds.join(
        latest_prediction_times(predictions), TURBINE_ID, "full"
    ).select(
        TURBINE_ID,
        "stored_from",
        period_start.alias("period_start"),
        "period_end",
        F.coalesce(period_start < F.col("period_end"), F.lit(False)).alias("has_work"),
    )


def scoring_backlog(records: DataFrame, predictions: DataFrame) -> DataFrame:
    """Return each turbine's formatted scoring period and its number of unscored readings."""
    periods = materialize(scoring_periods(records, predictions))
    clock_records = records.where(F.col("sensor") == CLOCK_SENSOR)
    unscored_counts = (
        join_lookup(clock_records, periods, [TURBINE_ID], "ts")
        .where(F.col("ts") > F.col("period_start"))
        .groupBy(TURBINE_ID)
        .count()
    )
    return periods.join(unscored_counts, TURBINE_ID, "left").select(
        TURBINE_ID,
        format_time("period_start").alias("start_time"),
        format_time("period_end").alias("end_time"),
        "has_work",
        F.coalesce("count", F.lit(0)).alias("backlog"),
    )
