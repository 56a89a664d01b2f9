"""Load a deployed fault model in any supported format."""

from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rotorwatch.functions.values import is_complete
from rotorwatch.models import FaultModel
from rotorwatch.models.forest import METADATA_FILE, Forest
from rotorwatch.models.node_table import NodeForest
from rotorwatch.sources.folders import Folder, resolve_path


def load_model(spark: SparkSession, path: str) -> FaultModel:
    """Load the latest model at `path`: a saved `Forest`, a legacy pipeline or a node table."""
    folder = Folder(spark, resolve_path(spark, path, "model"))
    if (folder / METADATA_FILE).exists():
        return Forest.load(spark, path)
    if (folder / "stages").exists():
        return _PipelineForest(folder.path)
    return NodeForest.load(spark, path)


class _PipelineForest:
    """Adapter for forests that earlier releases saved as Spark ML pipelines."""

    def __init__(self, path: str) -> None:
        self._pipeline = PipelineModel.load(path)
        self.features = self._pipeline.stages[0].getInputCols()

    def score(self, readings: DataFrame) -> DataFrame:
        """Add `proba`, the fault probability, which is null where a feature is missing."""
        probabilities = vector_to_array(
            F.col(self._pipeline.stages[1].getProbabilityCol())
        )
        proba = F.when(is_complete(self.features), probabilities[1])
        return self._pipeline.transform(readings).select(
            *readings.columns, proba.alias("proba")
        )


class DeployedModel:
    """Caches the deployed model for long-running jobs and reloads it when it is replaced."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._path = path
        self._version = resolve_path(spark, path, "model")
        self._model = load_model(spark, self._version)

    def current(self) -> FaultModel:
        """Return the latest model, reloading it if the version has changed."""
        latest_version = resolve_path(self._spark, self._path, "model")
        if latest_version != self._version:
            self._version, self._model = latest_version, load_model(
                self._spark, latest_version
            )
        return self._model
