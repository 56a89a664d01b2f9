"""Jobs that train a model from the raw logs and publish it."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rotorwatch.models import studies
from rotorwatch.models.forest import Forest, ForestSettings, NoExamplesError
from rotorwatch.models.node_table import nodes_of_saved_forest, read_nodes
from rotorwatch.models.per_turbine import EXAMPLES_PER_SHARD, TurbineForests
from rotorwatch.operators.joins import join_lookup
from rotorwatch.operators.rows import filter_after_period, filter_to_period
from rotorwatch.plans import examples, faults
from rotorwatch.schema import (
    FEATURES,
    FOREST_NODES_SCHEMA,
    HAS_MISSING,
    OPERATING_FEATURES,
    TURBINE_ID,
)
from rotorwatch.session import materialize, create_small_dataframe, new_work_dir
from rotorwatch.settings import TRAINING_PERIOD, Period
from rotorwatch.sources.logs import FAULT_LOG, SCADA_LOG, STATUS_LOG
from rotorwatch.sources.tables import publish

# The three operating states are much easier to classify than faults, so a small forest is enough.
_STATE_FOREST_SETTINGS = ForestSettings(trees=20, min_split=10)


def train_model(
    spark: SparkSession,
    scada_path: str,
    fault_path: str,
    model_path: str,
    period: Period = TRAINING_PERIOD,
    seed: int = ForestSettings.seed,
    max_depth: int | None = None,
    features: Sequence[str] = FEATURES,
) -> DataFrame:
    """Train the fleet-wide fault model on the ticks in `period` and publish it.

    Returns the training readings with their tick counts, scored by the reloaded model.
    """
    scada_df = SCADA_LOG.read(spark, scada_path)
    fault_df = FAULT_LOG.read(spark, fault_path)
    settings = ForestSettings(max_depth=max_depth, seed=seed)
    train_df = publish_model(scada_df, fault_df, model_path, period, settings, features)
    scored_df = Forest.load(spark, model_path).score(train_df)
    return scored_df.select("line_id", TURBINE_ID, "ticks", "fault_ticks", "proba")


def publish_model(
    scada_df: DataFrame,
    fault_df: DataFrame,
    model_path: str,
    period: Period = TRAINING_PERIOD,
    settings: ForestSettings = studies.FAULT_FOREST_SETTINGS,
    features: Sequence[str] = FEATURES,
) -> DataFrame:
    """Fit and publish the fault model, and return its training readings."""
    train_df = materialize(
        examples.training_readings(scada_df, fault_df, period, features=features)
    )
    weighted_df = examples.weighted_examples(train_df)
    forest = Forest.fit(
        weighted_df, [*features, HAS_MISSING], settings, weight="weight"
    )
    forest.save(scada_df.sparkSession, model_path)
    return train_df


def export_model(spark: SparkSession, model_path: str, nodes_path: str) -> None:
    """Export a trained model as a node table for faster scoring and explainability."""
    publish(nodes_of_saved_forest(spark, model_path), nodes_path)


def deploy_model(
    spark: SparkSession,
    scada_path: str,
    fault_path: str,
    nodes_path: str,
    period: Period = TRAINING_PERIOD,
    seed: int = ForestSettings.seed,
) -> DataFrame:
    """Train the fault model, publish it as a node table and return the published nodes.

    With no training examples, returns an empty DataFrame and leaves the existing model in place.
    """
    scada_df = SCADA_LOG.read(spark, scada_path)
    fault_df = FAULT_LOG.read(spark, fault_path)
    staging_path = new_work_dir(spark, "forest")
    try:
        publish_model(
            scada_df, fault_df, staging_path, period, ForestSettings(seed=seed)
        )
    except NoExamplesError:
        return create_small_dataframe(spark, [], FOREST_NODES_SCHEMA)
    export_model(spark, staging_path, nodes_path)
    return read_nodes(spark, nodes_path)


def tune_model(
    spark: SparkSession,
    scada_path: str,
    fault_path: str,
    model_path: str,
    depths: Sequence[int] = (4, 8, 16),
    period: Period = TRAINING_PERIOD,
) -> DataFrame:
    """Evaluate max depths on readings after `period`, publish the best model and report on all."""
    report_df, best_model = studies.tune_depth(
        _read_examples(spark, scada_path, fault_path), depths, period
    )
    best_model.save(spark, model_path)
    return report_df


def train_turbine_models(
    spark: SparkSession,
    scada_path: str,
    fault_path: str,
    model_path: str,
    period: Period = TRAINING_PERIOD,
    examples_per_shard: int = EXAMPLES_PER_SHARD,
) -> DataFrame:
    """Train and publish one forest per turbine, then score its readings after `period`."""
    labelled_df = _read_examples(spark, scada_path, fault_path)
    train_df = filter_to_period(labelled_df, period)
    unsaved_forests = TurbineForests.fit(
        train_df, FEATURES, examples_per_shard=examples_per_shard
    )
    unsaved_forests.save(spark, model_path)
    forests = TurbineForests.load(spark, model_path)
    scored_df = forests.score(filter_after_period(labelled_df, period))
    return (
        join_lookup(scored_df, forests.turbines, [TURBINE_ID], "ts", "left")
        .fillna(0, "train_examples")
        .select(TURBINE_ID, "ts", "is_fault", "train_examples", "proba")
    )


def train_state_classifier(
    spark: SparkSession,
    scada_path: str,
    status_path: str,
    model_path: str,
    period: Period = TRAINING_PERIOD,
) -> DataFrame:
    """Train and publish an operating-state classifier, then classify the readings after `period`.

    The model uses four features. Class weights are balanced, since rare states would otherwise
    almost never be predicted.
    """
    scada_df = SCADA_LOG.read(spark, scada_path)
    status_df = STATUS_LOG.read(spark, status_path)
    labelled_df = materialize(examples.state_examples(scada_df, status_df))
    train_df = filter_to_period(labelled_df, period).where(F.isnotnull("actual_class"))
    states = examples.STATE_NAMES
    balanced_df = examples.balance_classes(train_df, "actual_class", len(states))
    forest = Forest.fit(
        balanced_df,
        OPERATING_FEATURES,
        _STATE_FOREST_SETTINGS,
        "actual_class",
        len(states),
        "weight",
    )
    forest.save(spark, model_path)
    scored_df = Forest.load(spark, model_path).classify(
        filter_after_period(labelled_df, period), states
    )
    return scored_df.select(
        TURBINE_ID, "ts", "actual_class", "predicted_class", "class_name"
    )


def _read_examples(spark: SparkSession, scada_path: str, fault_path: str) -> DataFrame:
    """Label the raw log's complete readings and materialize them for reuse during training."""
    episodes_df = faults.episodes(FAULT_LOG.read(spark, fault_path))
    return materialize(
        examples.fault_examples(SCADA_LOG.read(spark, scada_path), episodes_df)
    )
