"""Data quality queries: completeness, reconciliation and profiling."""

from pyspark.sql import DataFrame, SparkSession

from rotorwatch.plans import quality
from rotorwatch.sources.fleet import Fleet


def source_time_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the time range covered by each source for each turbine."""
    fleet = Fleet(spark, data_dir)
    return quality.source_bounds(
        {
            "scada_raw": fleet.readings(),
            "status_log": fleet.statuses(),
            "fault_log": fleet.faults(),
            "sensor_store": fleet.records(),
            "stored_predictions": fleet.predictions(),
        }
    )


def data_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the gaps in each turbine's telemetry."""
    return quality.data_gaps(Fleet(spark, data_dir).readings())


def daily_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return time bucket coverage and the error and null counts per turbine and day."""
    return quality.daily_completeness(Fleet(spark, data_dir).readings())


def store_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the store with the raw log, counting mismatches and records missing from either."""
    fleet = Fleet(spark, data_dir)
    return quality.reconcile(fleet.readings(), fleet.records())


def sensor_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each feature's typical operating range per turbine as approximate quantiles."""
    return quality.sensor_ranges(Fleet(spark, data_dir).records())


def sensor_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct count per series; low cardinality indicates a dead or stuck sensor."""
    return quality.sensor_cardinality(Fleet(spark, data_dir).records())
