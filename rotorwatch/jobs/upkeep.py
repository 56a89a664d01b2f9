"""Table setup and maintenance jobs."""

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from rotorwatch.session import create_small_dataframe
from rotorwatch.sources.fleet import Fleet
from rotorwatch.sources.logs import FAULT_LOG, MALFORMED, SCADA_LOG, STATUS_LOG
from rotorwatch.sources.store import PredictionTable, SensorStore
from rotorwatch.sources.tables import publish
from rotorwatch.sources.turbine_files import read_turbine_file


def import_turbine(
    spark: SparkSession,
    scada_csv_path: str,
    status_csv_path: str,
    fault_csv_path: str,
    data_dir: str,
    turbine_id: int = 1,
) -> None:
    """Create a data directory from a single turbine's CSV files.

    Schema columns missing from a file are filled with nulls. Malformed rows are kept with a null
    timestamp, which marks them invalid. The sensor store is loaded with all telemetry sensors.
    """
    fleet = Fleet(spark, data_dir)
    paths = {
        SCADA_LOG: scada_csv_path,
        STATUS_LOG: status_csv_path,
        FAULT_LOG: fault_csv_path,
    }
    raw_logs = {
        log: read_turbine_file(spark, path, log, turbine_id)
        for log, path in paths.items()
    }
    for log, df in raw_logs.items():
        schema_df = create_small_dataframe(spark, [], log.schema)
        casts = {name: F.col(name).try_cast(dtype) for name, dtype in schema_df.dtypes}
        casts["date_time"] = F.when(F.isnull(MALFORMED), F.col("date_time"))
        df = df.withColumns({name: casts[name] for name in casts if name in df.columns})
        publish(
            schema_df.unionByName(df, allowMissingColumns=True), fleet.path(log.name)
        )
    fleet.store().replace_readings(SCADA_LOG.valid(raw_logs[SCADA_LOG]))
    PredictionTable(spark, fleet.predictions_path).create()


def copy_store(spark: SparkSession, source_path: str, store_path: str) -> None:
    """Create a writable sensor store from another store or Parquet with the same columns."""
    source = SensorStore(spark, source_path)
    SensorStore(spark, store_path).replace(source.read(), source.kept_catalog())


def copy_predictions(
    spark: SparkSession, source_path: str, predictions_path: str
) -> None:
    """Create a writable prediction table from another table or Parquet with the same columns."""
    PredictionTable(spark, predictions_path).replace(
        PredictionTable(spark, source_path).read()
    )


def compact(spark: SparkSession, store_path: str, predictions_path: str) -> None:
    """Compact small loads in the sensor store and prediction table. Stop their writers first."""
    SensorStore(spark, store_path).compact()
    PredictionTable(spark, predictions_path).compact()
