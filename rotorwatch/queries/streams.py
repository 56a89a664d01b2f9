"""Queries that replay archived data through the streaming jobs and return their output tables.

The archive is replayed in several batches, and the job is stopped and resumed between them.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rotorwatch.functions import ColumnOrName
from rotorwatch.functions.times import steps_since_epoch
from rotorwatch.operators.rows import filter_after_period
from rotorwatch.queries.workspace import Workspace
from rotorwatch.settings import HOUR
from rotorwatch.sources.fleet import Fleet
from rotorwatch.sources.logs import FAULT_LOG, SCADA_LOG, STATUS_LOG, with_parsed_time
from rotorwatch.sources.store import PredictionTable, SensorStore
from rotorwatch.streaming import alerts, dashboards, faults, ingest, scoring
from rotorwatch.streaming.replay import deliver, replay


def ingest_scada_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the telemetry log into a new sensor store and return its contents."""
    workspace = Workspace(spark, "ingest-stream")
    start_job = partial(
        ingest.ingest_stream,
        spark,
        workspace.landing,
        workspace.store,
        workspace.quarantine,
        workspace.progress,
    )
    replay(
        Fleet(spark, data_dir).lines(SCADA_LOG), "line_id", workspace.landing, start_job
    )
    return SensorStore(spark, workspace.store).read()


def backfill_then_live(
    spark: SparkSession, data_dir: str, cutover: str = "2015.01.01"
) -> DataFrame:
    """Backfill up to `cutover`, stream the rest and report what each phase loaded per series."""
    fleet = Fleet(spark, data_dir)
    workspace = Workspace(spark, "backfill")
    timestamped_lines = with_parsed_time(
        fleet.lines(SCADA_LOG), "date_time", SCADA_LOG.time_pattern
    )
    live_lines = filter_after_period(
        timestamped_lines, ingest.backfill_period(cutover)
    ).drop("ts")
    output_paths = workspace.store, workspace.quarantine, workspace.progress
    start_job = partial(
        ingest.backfill_and_stream,
        spark,
        fleet.scada_path,
        cutover,
        workspace.landing,
        *output_paths,
    )
    replay(live_lines, "line_id", workspace.landing, start_job)
    return ingest.cutover_report(SensorStore(spark, workspace.store), cutover)


def score_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the telemetry log as a stream and return the prediction table."""
    fleet = Fleet(spark, data_dir)
    return _replay_to_scorer(
        fleet, fleet.lines(SCADA_LOG), "line_id", scoring.score_readings
    )


def stream_score_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return predictions for a stream of single-sensor records with simulated per-sensor delays."""
    fleet = Fleet(spark, data_dir)
    arrival_hour = _hours_since_epoch() + F.pmod(F.hash("sensor"), F.lit(24))
    return _replay_to_scorer(
        fleet, fleet.raw_records(), arrival_hour, scoring.score_records
    )


def live_ingest_with_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run streaming ingest and scoring concurrently on one store and return the prediction table.

    The scorer first runs alone on the existing store. For each batch, it then runs concurrently
    with ingestion and once more afterwards to pick up any records it missed, so the result does
    not depend on job timing. `is_new` flags rows absent from the fleet's original table.
    """
    fleet = Fleet(spark, data_dir)
    workspace = Workspace(spark, "live")
    workspace.copy_store_and_predictions(fleet)
    ingest_paths = (
        workspace.landing,
        workspace.store,
        workspace.quarantine,
        f"{workspace.progress}/ingest",
    )
    scoring_paths = (
        workspace.store,
        fleet.model_path,
        workspace.predictions,
        f"{workspace.progress}/scoring",
    )
    start_scorer = partial(scoring.follow_store, spark, *scoring_paths, every=None)

    start_scorer().awaitTermination()
    for _ in deliver(fleet.lines(SCADA_LOG), "line_id", workspace.landing):
        for query in [ingest.ingest_stream(spark, *ingest_paths), start_scorer()]:
            query.awaitTermination()
        start_scorer().awaitTermination()
    return workspace.grown_predictions()


def stream_fault_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the fault log and return the resulting episode table."""
    lines = Fleet(spark, data_dir).lines(FAULT_LOG)
    return faults.episode_table(
        spark, _replay(lines, "line_id", faults.track_episodes)
    ).read()


def stream_readings_before_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the fault and telemetry streams, matching each fault tick to the preceding hour."""
    fleet = Fleet(spark, data_dir)
    workspace = Workspace(spark, "match-readings")
    landing_paths = f"{workspace.landing}/scada", f"{workspace.landing}/faults"
    telemetry_batches = deliver(fleet.lines(SCADA_LOG), "line_id", landing_paths[0])
    fault_batches = deliver(fleet.lines(FAULT_LOG), "line_id", landing_paths[1])
    for _ in zip(telemetry_batches, fault_batches, strict=True):
        faults.match_readings(
            spark, *landing_paths, workspace.output, workspace.progress
        ).awaitTermination()
    return faults.match_table(spark, workspace.output).read()


def stream_current_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the status log and return each turbine's current status."""
    lines = Fleet(spark, data_dir).lines(STATUS_LOG)
    return dashboards.status_table(
        spark, _replay(lines, "line_id", dashboards.track_status)
    ).read()


def stream_hourly_sensor_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the store's records and return each feature's hourly minimum, mean and maximum."""
    path = _replay(
        Fleet(spark, data_dir).raw_records(),
        _hours_since_epoch(),
        dashboards.track_hours,
    )
    return dashboards.hourly_stats_table(spark, path).read().drop("value_sum")


def stream_late_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the readings that arrived after a newer reading from the same turbine."""
    path = _replay(
        Fleet(spark, data_dir).lines(SCADA_LOG), "line_id", alerts.flag_late_readings
    )
    return alerts.late_reading_table(spark, path).read()


def stream_alert_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the predictions and return one alert per run of high fault probabilities."""
    path = _replay(
        Fleet(spark, data_dir).predictions(), _hours_since_epoch(), alerts.track_alerts
    )
    return alerts.alert_table(spark, path).read()


def _hours_since_epoch() -> Column:
    return steps_since_epoch("ts", HOUR)


def _replay(
    archive: DataFrame, order_by: ColumnOrName, job: Callable[..., StreamingQuery]
) -> str:
    """Replay an archive through a job with a single output table and return that table's path."""
    spark = archive.sparkSession
    workspace = Workspace(spark, job.__name__)
    start_job = partial(
        job, spark, workspace.landing, workspace.output, workspace.progress
    )
    replay(archive, order_by, workspace.landing, start_job)
    return workspace.output


def _replay_to_scorer(
    fleet: Fleet,
    archive: DataFrame,
    order_by: ColumnOrName,
    job: Callable[..., StreamingQuery],
) -> DataFrame:
    workspace = Workspace(fleet.spark, job.__name__)
    paths = (
        workspace.landing,
        fleet.model_path,
        workspace.predictions,
        workspace.progress,
    )
    replay(
        archive,
        order_by,
        workspace.landing,
        partial(job, fleet.spark, *paths, every=None),
    )
    return PredictionTable(fleet.spark, workspace.predictions).read()
