"""Training, persistence, scoring and explainability for fault models."""

from typing import Protocol

from pyspark.sql import DataFrame


class FaultModel(Protocol):
    """The model interface used by scoring jobs, independent of training method and storage."""

    @property
    def features(self) -> list[str]:
        """The feature column names, in the order the model expects."""

    def score(self, readings: DataFrame) -> DataFrame:
        """Add `proba`, the fault probability, which is null where a feature is missing."""
