"""Queries that read and export time series from the sensor store."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rotorwatch.jobs import exports, ingest
from rotorwatch.operators.rows import sort_by_time
from rotorwatch.operators.windows import add_row_number
from rotorwatch.queries.workspace import Workspace
from rotorwatch.schema import TURBINE_ID, numeric_sensors, text_sensors
from rotorwatch.settings import TRAINING_PERIOD, Period
from rotorwatch.sources.fleet import Fleet
from rotorwatch.sources.store import READING_KEY, SensorStore

ROTOR_SENSORS = ("wec_ava_windspeed", "wec_max_windspeed", "wec_ava_rotation")


def read_sensor_series(
    spark: SparkSession, data_dir: str, sensor: str = "ambient_temp"
) -> DataFrame:
    """Return one sensor's full history, sorted and numbered by time for each turbine."""
    records = Fleet(spark, data_dir).store().read_sensors([sensor])
    numbered = add_row_number(records, [TURBINE_ID], ["ts"], "seq_no")
    return sort_by_time(
        numbered.select(TURBINE_ID, "ts", "seq_no", "num_value"), [TURBINE_ID]
    )


def readings_in_period(
    spark: SparkSession,
    data_dir: str,
    sensors: Sequence[str] = ROTOR_SENSORS,
    period: Period = TRAINING_PERIOD,
) -> DataFrame:
    """Return the records for `sensors` within `period`, inclusive of both bounds."""
    return (
        Fleet(spark, data_dir).store().read_sensors(sensors, period).drop("text_value")
    )


def export_wide_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all stored series to CSV in wide format and read the result back."""
    workspace = Workspace(spark, "export-sensors")
    return exports.export_sensors(
        spark, Fleet(spark, data_dir).store_path, workspace.output
    )


def export_catalog_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all uploaded sensors to CSV in wide format and read them back as arrays."""
    workspace = Workspace(spark, "export-catalog")
    ingest.ingest_uploads(
        spark,
        Fleet(spark, data_dir).uploads_path,
        workspace.store,
        workspace.quarantine,
    )
    catalog = SensorStore(spark, workspace.store).catalog()
    numeric_columns = numeric_sensors(catalog)
    text_columns = text_sensors(catalog)
    return exports.export_sensors(spark, workspace.store, workspace.output).select(
        *READING_KEY,
        F.lit(numeric_columns).cast("array<string>").alias("num_sensors"),
        F.array(*numeric_columns).cast("array<double>").alias("num_values"),
        F.lit(text_columns).cast("array<string>").alias("text_sensors"),
        F.array(*text_columns).cast("array<string>").alias("text_values"),
    )


def sql_transform_json(
    spark: SparkSession,
    data_dir: str,
    query: str = "SELECT turbine_id, datetime, value FROM ambient_temp",
    transform: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    """Run SQL on the stored series, apply `transform`, export to JSON and read the result back."""
    fleet = Fleet(spark, data_dir)
    workspace = Workspace(spark, "export-query")
    result = exports.export_query(
        spark, fleet.store_path, query, workspace.output, transform=transform
    )
    return result.withColumnsRenamed({"datetime": "ts", "value": "num_value"})
