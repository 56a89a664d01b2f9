"""Model training and evaluation queries."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rotorwatch.jobs import onboarding, scoring, training
from rotorwatch.models import studies
from rotorwatch.models.baseline import compute_odds_ratios
from rotorwatch.models.forest import Forest
from rotorwatch.models.node_table import collect_trees
from rotorwatch.models.regimes import assign_regimes
from rotorwatch.operators.reshape import to_wide
from rotorwatch.operators.rows import filter_to_period
from rotorwatch.plans.examples import fault_examples, warning_examples
from rotorwatch.plans.faults import episode_causes, episodes
from rotorwatch.queries.workspace import Workspace
from rotorwatch.schema import FEATURES, OPERATING_FEATURES
from rotorwatch.session import materialize, create_small_dataframe
from rotorwatch.settings import TRAINING_PERIOD
from rotorwatch.sources.fleet import Fleet
from rotorwatch.sources.store import READING_KEY


def train_fault_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train, save and reload a fault model, then score the training readings."""
    fleet = Fleet(spark, data_dir)
    workspace = Workspace(spark, "train")
    return training.train_model(
        spark, fleet.scada_path, fleet.fault_path, workspace.model
    )


def train_from_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a model on the sensors found in the uploads and score their holdout readings."""
    fleet = Fleet(spark, data_dir)
    workspace = Workspace(spark, "train-uploads")
    return onboarding.train_on_uploads(
        spark,
        fleet.uploads_path,
        fleet.fault_path,
        workspace.store,
        workspace.quarantine,
        workspace.model,
    )


def publish_fault_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a fault model, publish it for scoring and return one row per published tree."""
    fleet = Fleet(spark, data_dir)
    workspace = Workspace(spark, "deploy")
    nodes = training.deploy_model(
        spark, fleet.scada_path, fleet.fault_path, workspace.model
    )
    return collect_trees(nodes)


def trained_feature_importances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a fault model and return its feature importances."""
    fleet = Fleet(spark, data_dir)
    workspace = Workspace(spark, "train")
    training.publish_model(fleet.readings(), fleet.faults(), workspace.model)
    importances = Forest.load(spark, workspace.model).importances()
    rows = [
        (name, index, importance)
        for index, (name, importance) in enumerate(importances.items())
    ]
    return create_small_dataframe(
        spark, rows, "feature string, feature_no int, importance double"
    )


def retrain_and_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and publish a model, score the whole backlog and return the new predictions."""
    fleet = Fleet(spark, data_dir)
    workspace = Workspace(spark, "retrain")
    training.publish_model(fleet.readings(), fleet.faults(), workspace.model)
    workspace.copy_predictions(fleet)
    return scoring.score_pending(
        spark,
        fleet.store_path,
        workspace.model,
        workspace.predictions,
        origin=datetime.min,
    )


def tune_fault_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return holdout metrics for each maximum tree depth and save the best model."""
    fleet = Fleet(spark, data_dir)
    workspace = Workspace(spark, "tune")
    return training.tune_model(
        spark, fleet.scada_path, fleet.fault_path, workspace.model
    )


def per_turbine_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train one model per turbine and use it to score that turbine's holdout readings."""
    fleet = Fleet(spark, data_dir)
    workspace = Workspace(spark, "turbine-models")
    return training.train_turbine_models(
        spark, fleet.scada_path, fleet.fault_path, workspace.model
    )


def classify_operating_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify the holdout readings as producing, waiting or other using four features."""
    fleet = Fleet(spark, data_dir)
    workspace = Workspace(spark, "state-model")
    return training.train_state_classifier(
        spark, fleet.scada_path, fleet.status_path, workspace.model
    )


def holdout_fault_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return out-of-sample scores for the readings after the training period."""
    return studies.score_holdout(_load_fault_examples(spark, data_dir))


def early_warning_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability of a fault within the next hour for each healthy holdout reading."""
    fleet = Fleet(spark, data_dir)
    labelled = materialize(warning_examples(fleet.readings(), episodes(fleet.faults())))
    return studies.score_holdout(labelled, "fault_ahead")


def cross_validate_turbines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an out-of-fold score for every reading, with folds grouped by turbine."""
    return studies.cross_validate(_load_fault_examples(spark, data_dir))


def select_model_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return metrics for each feature elimination step; `chosen` flags the selected sensor set."""
    return studies.eliminate_features(_load_fault_examples(spark, data_dir))


def diagnose_fault_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the actual and predicted fault code for each holdout reading within an episode."""
    fleet = Fleet(spark, data_dir)
    labelled = fault_examples(fleet.readings(), episode_causes(fleet.faults()))
    fault_readings = labelled.where(F.col("is_fault") == 1).withColumnRenamed(
        "first_fault", "actual_fault"
    )
    return studies.diagnose(materialize(fault_readings))


def logistic_fault_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a logistic regression baseline for the forest and return each sensor's odds ratio."""
    fleet = Fleet(spark, data_dir)
    training_readings = filter_to_period(fleet.readings(), TRAINING_PERIOD)
    return compute_odds_ratios(
        fault_examples(training_readings, episodes(fleet.faults())), FEATURES
    )


def operating_regimes(
    spark: SparkSession, data_dir: str, num_regimes: int = 4
) -> DataFrame:
    """Assign each stored reading to an operating regime, numbered by ascending wind speed."""
    readings = to_wide(
        Fleet(spark, data_dir).records(), READING_KEY, OPERATING_FEATURES
    ).dropna()
    return assign_regimes(readings, OPERATING_FEATURES, num_regimes)


def _load_fault_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    fleet = Fleet(spark, data_dir)
    return materialize(fault_examples(fleet.readings(), episodes(fleet.faults())))
