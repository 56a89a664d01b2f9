"""Streaming ingestion of telemetry into the sensor store."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rotorwatch.functions.times import time_literal
from rotorwatch.operators.rows import filter_to_period
from rotorwatch.schema import TURBINE_ID
from rotorwatch.settings import Period
from rotorwatch.sources.folders import Folder
from rotorwatch.sources.logs import SCADA_LOG, Quarantine
from rotorwatch.sources.store import SensorStore
from rotorwatch.streaming.runner import (
    LINES_PER_CHUNK,
    split_into_chunks,
    read_parquet_stream,
    start,
)

CUTOVER_FORMAT = "%Y.%m.%d"


def ingest_stream(
    spark: SparkSession,
    source_path: str,
    store_path: str,
    quarantine_path: str,
    progress_path: str,
    every: timedelta | None = None,
    lines_per_step: int = LINES_PER_CHUNK,
) -> StreamingQuery:
    """Ingest telemetry lines as per-sensor records, keeping the first value for each timestamp.

    Each batch is written as one load, so all records of a reading become visible atomically. A
    backlog larger than `lines_per_step` is split into several loads, in `line_id` order.
    """
    stream = read_parquet_stream(spark, source_path, SCADA_LOG.schema)
    store = SensorStore(spark, store_path).create()
    quarantine = Quarantine(spark, quarantine_path)

    def ingest_batch(batch_df: DataFrame, _: int) -> None:
        for chunk in split_into_chunks(batch_df, lines_per_step):
            with quarantine.screening(SCADA_LOG, chunk) as readings:
                store.add_readings(readings)

    return start(stream, ingest_batch, progress_path, every)


def backfill_period(cutover: str) -> Period:
    """Return the period up to and including 00:00 on the `cutover` date (YYYY.MM.DD)."""
    try:
        return Period(end=datetime.strptime(cutover, CUTOVER_FORMAT))
    except ValueError:
        raise ValueError(
            f"the cutover must be a date like 2015.01.01, not {cutover!r}"
        ) from None


def backfill_and_stream(
    spark: SparkSession,
    history_path: str,
    cutover: str,
    source_path: str,
    store_path: str,
    quarantine_path: str,
    progress_path: str,
    every: timedelta | None = None,
) -> StreamingQuery:
    """Rebuild the store from historical data up to `cutover`, then start streaming ingestion.

    A completion marker is written under `progress_path`, so a restart skips the backfill.
    The stream may overlap the history, since it inserts only records missing from the store.
    """
    period = backfill_period(cutover)
    marker_folder = Folder(spark, progress_path) / "backfilled"
    saved_cutover = marker_folder.last_name("*")
    requested_cutover = period.end.date().isoformat()
    if saved_cutover is None:
        lines = SCADA_LOG.read_lines(spark, history_path)
        with Quarantine(spark, quarantine_path).screening(SCADA_LOG, lines) as readings:
            SensorStore(spark, store_path).replace_readings(
                filter_to_period(readings, period)
            )
        (marker_folder / requested_cutover).make()
    elif saved_cutover != requested_cutover:
        raise ValueError(
            f"{progress_path} belongs to a backfill up to {saved_cutover}, not {requested_cutover}"
        )
    return ingest_stream(
        spark, source_path, store_path, quarantine_path, progress_path, every
    )


def cutover_report(store: SensorStore, cutover: str) -> DataFrame:
    """Summarize each series by phase: `backfill` up to the cutover and `live` after it."""
    is_backfill = F.col("ts") <= time_literal(backfill_period(cutover).end)
    phase = F.when(is_backfill, "backfill").otherwise("live")
    return (
        store.read()
        .groupBy(TURBINE_ID, "sensor", phase.alias("phase"))
        .agg(
            F.count("*").alias("records"),
            F.count_if(F.isnull("num_value") & F.isnull("text_value")).alias("missing"),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
            F.sum("num_value").alias("value_sum"),
        )
    )
