"""Access to the fleet's tables, each stored as `<name>.parquet` in one data directory."""

from pyspark.sql import DataFrame, SparkSession

from rotorwatch.sources.logs import FAULT_LOG, SCADA_LOG, STATUS_LOG, Log
from rotorwatch.sources.store import STORE_LAYOUT, PredictionTable, SensorStore
from rotorwatch.sources.tables import Table


class Fleet:
    """Table paths and convenience readers for a data directory."""

    def __init__(self, spark: SparkSession, data_dir: str) -> None:
        self.spark = spark
        self.data_dir = str(data_dir).rstrip("/")
        self.uploads_path = self.path("scada_files")
        self.scada_path = self.path(SCADA_LOG.name)
        self.status_path = self.path(STATUS_LOG.name)
        self.fault_path = self.path(FAULT_LOG.name)
        self.store_path = self.path("sensor_store")
        self.predictions_path = self.path("stored_predictions")
        self.model_path = self.path("forest_nodes")

    def path(self, table_name: str) -> str:
        """Return the path of a table."""
        return f"{self.data_dir}/{table_name}.parquet"

    def lines(self, log: Log) -> DataFrame:
        """Read all raw lines of a log."""
        return log.read_lines(self.spark, self.path(log.name))

    def readings(self) -> DataFrame:
        """Read the valid telemetry lines."""
        return SCADA_LOG.read(self.spark, self.scada_path)

    def statuses(self) -> DataFrame:
        """Read the valid status messages."""
        return STATUS_LOG.read(self.spark, self.status_path)

    def faults(self) -> DataFrame:
        """Read the valid fault messages, which may include duplicate deliveries."""
        return FAULT_LOG.read(self.spark, self.fault_path)

    def store(self) -> SensorStore:
        """Return the sensor store."""
        return SensorStore(self.spark, self.store_path)

    def records(self) -> DataFrame:
        """Read all sensor store records."""
        return self.store().read()

    def raw_records(self) -> DataFrame:
        """Read all sensor store records without converting NaN to null."""
        return Table(self.spark, self.store_path, STORE_LAYOUT).read()

    def predictions(self) -> DataFrame:
        """Read all stored predictions."""
        return PredictionTable(self.spark, self.predictions_path).read()
