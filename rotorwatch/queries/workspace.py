"""Per-run working paths that queries pass to their jobs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rotorwatch.jobs import upkeep
from rotorwatch.session import meanwhile, new_work_dir
from rotorwatch.sources.fleet import Fleet
from rotorwatch.sources.store import PredictionTable, SensorStore
from rotorwatch.sources.tables import LOAD_ID, Table


class Workspace:
    """Output paths for a single run, all under a new work directory."""

    def __init__(self, spark: SparkSession, name: str) -> None:
        self.spark = spark
        self.root = new_work_dir(spark, name)
        self.landing = f"{self.root}/landing"
        self.store = f"{self.root}/store"
        self.predictions = f"{self.root}/predictions"
        self.model = f"{self.root}/model"
        self.output = f"{self.root}/output"
        self.quarantine = f"{self.root}/quarantine"
        self.progress = f"{self.root}/progress"

    def copy_store(self, fleet: Fleet) -> None:
        """Create a writable copy of the fleet's sensor store."""
        upkeep.copy_store(self.spark, fleet.store_path, self.store)

    def copy_predictions(self, fleet: Fleet) -> None:
        """Create a writable copy of the fleet's predictions."""
        upkeep.copy_predictions(self.spark, fleet.predictions_path, self.predictions)

    def copy_store_and_predictions(self, fleet: Fleet) -> None:
        """Create writable copies of the sensor store and the predictions concurrently."""
        with meanwhile(self.spark, lambda: self.copy_predictions(fleet)):
            self.copy_store(fleet)

    def grown_store(self) -> DataFrame:
        """Read the workspace's sensor store; `is_new` flags rows added since the copy."""
        return _read_with_new_flag(SensorStore(self.spark, self.store))

    def grown_predictions(self) -> DataFrame:
        """Read the workspace's predictions; `is_new` flags rows added since the copy."""
        return _read_with_new_flag(PredictionTable(self.spark, self.predictions))


def _read_with_new_flag(table: Table) -> DataFrame:
    return table.read_loads().withColumn("is_new", F.col(LOAD_ID) > 0).drop(LOAD_ID)
