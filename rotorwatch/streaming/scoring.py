"""Streaming fault scoring from wide readings, single-sensor records or the sensor store.

The model is resolved for every batch, so a newly published one is picked up without a restart.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rotorwatch import schema
from rotorwatch.functions.values import count_nulls, nan_to_null
from rotorwatch.jobs.scoring import score_arrivals
from rotorwatch.models.loading import DeployedModel
from rotorwatch.operators.rows import keep_first, filter_by_values
from rotorwatch.plans.features import ComputedFeatures, derive_features, source_sensors
from rotorwatch.schema import TURBINE_ID
from rotorwatch.session import materialize, run_concurrently
from rotorwatch.settings import SCORING_INTERVAL
from rotorwatch.sources.logs import SCADA_LOG
from rotorwatch.sources.store import READING_KEY, PredictionTable, SensorStore
from rotorwatch.sources.tables import TableLayout, collect_distinct_days
from rotorwatch.streaming.runner import (
    LINES_PER_CHUNK,
    split_into_chunks,
    read_parquet_stream,
    start,
    ticks,
)
from rotorwatch.streaming.state import IS_RETIRED, RevisedTable


def score_readings(
    spark: SparkSession,
    source_path: str,
    model_path: str,
    predictions_path: str,
    progress_path: str,
    every: timedelta | None = SCORING_INTERVAL,
    computed: ComputedFeatures | None = None,
    lines_per_step: int = LINES_PER_CHUNK,
) -> StreamingQuery:
    """Score incoming telemetry, however late, keeping the first line per turbine and timestamp."""
    stream = read_parquet_stream(spark, source_path, SCADA_LOG.schema)
    deployed_model = DeployedModel(spark, model_path)
    predictions = PredictionTable(spark, predictions_path).create()

    def score_batch(batch_df: DataFrame, _: int) -> None:
        for chunk in split_into_chunks(batch_df, lines_per_step):
            model = deployed_model.current()
            readings = SCADA_LOG.valid(chunk)
            deduplicated = keep_first(readings, READING_KEY, ["line_id"])
            scored = model.score(
                derive_features(deduplicated, model.features, computed)
            )
            predictions.insert_if_absent(scored, during=collect_distinct_days(readings))

    return start(stream, score_batch, progress_path, every)


def score_records(
    spark: SparkSession,
    source_path: str,
    model_path: str,
    predictions_path: str,
    progress_path: str,
    every: timedelta | None = SCORING_INTERVAL,
    computed: ComputedFeatures | None = None,
) -> StreamingQuery:
    """Assemble single-sensor records into readings and score each in the batch that completes it.

    Incomplete readings are buffered in a table under `progress_path`. A record with a null value
    counts as received.
    """
    stream = read_parquet_stream(spark, source_path, schema.RECORDS_SCHEMA)
    deployed_model = DeployedModel(spark, model_path)
    predictions = PredictionTable(spark, predictions_path).create()

    def score_batch(batch_df: DataFrame, batch_id: int) -> None:
        model = deployed_model.current()
        sensors = source_sensors(model.features, computed)
        days = collect_distinct_days(batch_df)
        pending_table = _incomplete_readings_table(
            spark, f"{progress_path}/incomplete", sensors
        )
        readings = materialize(
            _assemble_readings(batch_df, pending_table.before(batch_id, days), sensors)
        )

        is_complete = count_nulls(sensors) == 0
        state_updates = readings.where(F.col("was_waiting") | ~is_complete)
        state_updates = state_updates.withColumn(IS_RETIRED, is_complete)
        sensor_values = {sensor: nan_to_null(sensor) for sensor in sensors}
        complete_readings = readings.where(is_complete).withColumns(sensor_values)
        complete_readings = derive_features(complete_readings, model.features, computed)
        run_concurrently(
            spark,
            [
                lambda: predictions.insert_if_absent(
                    model.score(complete_readings), during=days
                ),
                lambda: pending_table.write_batch(batch_id, state_updates, days),
            ],
        )

    return start(stream, score_batch, progress_path, every)


def _incomplete_readings_table(
    spark: SparkSession, path: str, sensors: Sequence[str]
) -> RevisedTable:
    sensor_ddl = ", ".join(f"`{sensor}` double" for sensor in sensors)
    layout = TableLayout(
        f"turbine_id bigint, ts timestamp_ntz, {sensor_ddl}", (TURBINE_ID, "ts"), "ts"
    )
    return RevisedTable(spark, path, layout)


def _assemble_readings(
    records: DataFrame, pending: DataFrame, sensors: Sequence[str]
) -> DataFrame:
    """Pivot `records` into readings and merge in matching `pending` rows, flagged `was_waiting`.

    Null means the sensor's record has not arrived yet. A record without a value is stored as NaN.
    """
    value = F.coalesce("num_value", F.lit(float("nan")))
    sensor_columns = [
        F.when(F.col("sensor") == sensor, value).alias(sensor) for sensor in sensors
    ]
    new_rows = filter_by_values(records, "sensor", sensors).select(
        *READING_KEY, *sensor_columns
    )
    return (
        new_rows.withColumn("is_touched", F.lit(True))
        .unionByName(
            pending.withColumn("was_waiting", F.lit(True)), allowMissingColumns=True
        )
        .groupBy(READING_KEY)
        .agg(
            *(
                F.min(name).alias(name)
                for name in (*sensors, "is_touched", "was_waiting")
            )
        )
        .where("is_touched")
    )


def follow_store(
    spark: SparkSession,
    store_path: str,
    model_path: str,
    predictions_path: str,
    progress_path: str,
    every: timedelta | None = SCORING_INTERVAL,
    computed: ComputedFeatures | None = None,
) -> StreamingQuery:
    """Poll the store and run incremental scoring whenever an ingestion job has added data.

    The two jobs share only the store, whose loads are atomic, so either can stop and restart
    independently. Each run calls `score_arrivals`, which scores every reading up to its turbine's
    latest clock record, including late ones. Incomplete readings get a null prediction.
    """
    store = SensorStore(spark, store_path).create()
    PredictionTable(spark, predictions_path).create()
    last_scored_offset = None

    def score_if_updated(*_: object) -> None:
        nonlocal last_scored_offset
        current_offset = store.folder.newest_version().path, store.next_load()
        if current_offset != last_scored_offset:
            score_arrivals(spark, store_path, model_path, predictions_path, computed)
            last_scored_offset = current_offset

    return start(ticks(spark), score_if_updated, progress_path, every)
