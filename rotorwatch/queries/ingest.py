"""Ingestion queries for uploaded files, log batches and rejected records."""

from pyspark.sql import DataFrame, SparkSession

from rotorwatch.jobs import ingest
from rotorwatch.operators.rows import flag_errors, keep_first
from rotorwatch.operators.windows import shift_to_previous_timestamp
from rotorwatch.queries.workspace import Workspace
from rotorwatch.schema import SENSORS, TURBINE_ID
from rotorwatch.sources.fleet import Fleet
from rotorwatch.sources.store import READING_KEY


def sensor_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each uploaded column with its normalized name, inferred type and storage type."""
    workspace = Workspace(spark, "sensor-catalog")
    return ingest.catalog_uploads(
        spark, Fleet(spark, data_dir).uploads_path, workspace.output
    )


def ingest_scada_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the uploaded files into a new sensor store and return its contents."""
    fleet = Fleet(spark, data_dir)
    workspace = Workspace(spark, "ingest-files")
    return ingest.ingest_uploads(
        spark, fleet.uploads_path, workspace.store, workspace.quarantine
    )


def merge_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the store after merging in the telemetry log; `is_new` flags inserted records."""
    fleet = Fleet(spark, data_dir)
    workspace = Workspace(spark, "merge-readings")
    workspace.copy_store(fleet)
    ingest.merge_delivery(
        spark, fleet.scada_path, workspace.store, workspace.quarantine
    )
    return workspace.grown_store()


def raw_log_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rejected telemetry, status and fault log lines, with the rejection reason."""
    fleet = Fleet(spark, data_dir)
    workspace = Workspace(spark, "validate-logs")
    return ingest.validate_logs(
        spark,
        fleet.scada_path,
        fleet.status_path,
        fleet.fault_path,
        workspace.quarantine,
    )


def parse_scada_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the telemetry log into typed readings with an error flag."""
    return flag_errors(Fleet(spark, data_dir).readings())


def previous_row_stamping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reproduce the legacy loader, which gave each reading the previous line's timestamp."""
    shifted = shift_to_previous_timestamp(
        Fleet(spark, data_dir).readings(), [TURBINE_ID], ["line_id"]
    )
    deduplicated = keep_first(shifted, READING_KEY, ["line_id"])
    return deduplicated.select(*READING_KEY, "line_id", "own_ts", *SENSORS)
