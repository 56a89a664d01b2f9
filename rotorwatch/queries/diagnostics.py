"""Queries that analyze sensor data, status and predictions against fault episodes."""

from pyspark.sql import DataFrame, SparkSession

from rotorwatch.plans import diagnostics, monitoring
from rotorwatch.plans.faults import episodes
from rotorwatch.schema import TURBINE_ID
from rotorwatch.settings import ALERT_THRESHOLD
from rotorwatch.sources.fleet import Fleet


def episode_status_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the status messages from an hour before to an hour after each episode."""
    fleet = Fleet(spark, data_dir)
    return diagnostics.status_around_episodes(
        fleet.statuses(), episodes(fleet.faults())
    )


def episode_sensor_phases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return feature statistics during each episode and for the hour before and after it."""
    fleet = Fleet(spark, data_dir)
    return diagnostics.sensor_stats_by_phase(fleet.records(), episodes(fleet.faults()))


def sensor_fault_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each feature between faulty and normal operation across the fleet."""
    fleet = Fleet(spark, data_dir)
    return diagnostics.fault_profile(fleet.records(), episodes(fleet.faults()))


def error_flag_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure agreement between the telemetry error flag and the fault log."""
    fleet = Fleet(spark, data_dir)
    return diagnostics.error_flag_agreement(fleet.readings(), episodes(fleet.faults()))


def power_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each turbine's power by wind speed relative to the fleet, excluding faults."""
    fleet = Fleet(spark, data_dir)
    return diagnostics.power_curve(fleet.records(), episodes(fleet.faults()))


def episode_energy_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the energy lost per episode, relative to healthy turbines at the same wind speed."""
    fleet = Fleet(spark, data_dir)
    return diagnostics.energy_loss(fleet.records(), episodes(fleet.faults()))


def fleet_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each turbine's latest reading time, status, fault and fault probability."""
    fleet = Fleet(spark, data_dir)
    return diagnostics.fleet_snapshot(
        fleet.records(), fleet.statuses(), fleet.faults(), fleet.predictions()
    )


def prediction_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Brier score and ROC AUC of the stored predictions per turbine."""
    fleet = Fleet(spark, data_dir)
    labelled = monitoring.labelled_predictions(
        fleet.predictions(), episodes(fleet.faults())
    )
    return monitoring.evaluate_predictions(labelled, [TURBINE_ID])


def alert_threshold_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision and recall at each stored probability, for choosing an alert threshold."""
    fleet = Fleet(spark, data_dir)
    labelled = monitoring.labelled_predictions(
        fleet.predictions(), episodes(fleet.faults())
    )
    return monitoring.threshold_curve(labelled)


def episode_detection(
    spark: SparkSession, data_dir: str, threshold: float = ALERT_THRESHOLD
) -> DataFrame:
    """Report whether the stored predictions detected each episode, and the lead time."""
    fleet = Fleet(spark, data_dir)
    return monitoring.episode_detection(
        fleet.predictions(), episodes(fleet.faults()), threshold
    )


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each feature's drift since the training period."""
    return monitoring.feature_drift(Fleet(spark, data_dir).records())
