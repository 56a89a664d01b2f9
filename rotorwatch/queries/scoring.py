"""Batch scoring and explainability queries for the deployed model."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rotorwatch.jobs import scoring
from rotorwatch.models import node_table
from rotorwatch.plans.features import (
    ComputedFeature,
    ComputedFeatures,
    derive_features,
    feature_columns,
    feature_vectors,
    scoring_backlog,
)
from rotorwatch.queries.workspace import Workspace
from rotorwatch.schema import MODEL_FEATURES, TURBINE_ID
from rotorwatch.settings import ALERT_THRESHOLD
from rotorwatch.sources.fleet import Fleet
from rotorwatch.sources.store import READING_KEY

# A stator runs about this many degrees warmer than the adjacent bearing.
STATOR_OVER_BEARING = 20
STATOR_ESTIMATE = ComputedFeature(
    ("stator_temp", "bearing_temp"),
    lambda stator_temp, bearing_temp: F.coalesce(
        stator_temp, bearing_temp + STATOR_OVER_BEARING
    ),
)


def pending_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each turbine's scoring backlog, from its latest prediction to its latest reading."""
    fleet = Fleet(spark, data_dir)
    return scoring_backlog(fleet.records(), fleet.predictions())


def assemble_features(
    spark: SparkSession,
    data_dir: str,
    features: Sequence[str] = MODEL_FEATURES,
    computed: ComputedFeatures | None = None,
) -> DataFrame:
    """Assemble stored and computed features into vectors in the model's feature order."""
    return feature_vectors(Fleet(spark, data_dir).records(), features, computed)


def score_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the prediction table after one scoring run; `is_new` flags inserted rows."""
    fleet = Fleet(spark, data_dir)
    workspace = Workspace(spark, "score-pending")
    workspace.copy_predictions(fleet)
    scoring.score_pending(
        spark, fleet.store_path, fleet.model_path, workspace.predictions
    )
    return workspace.grown_predictions()


def score_computed_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the backlog, imputing missing stator temperatures, and return the new predictions."""
    fleet = Fleet(spark, data_dir)
    workspace = Workspace(spark, "score-computed")
    workspace.copy_predictions(fleet)
    computed = {"stator_temp": STATOR_ESTIMATE}
    new_predictions = scoring.score_pending(
        spark,
        fleet.store_path,
        fleet.model_path,
        workspace.predictions,
        computed=computed,
    )
    imputed = derive_features(
        fleet.store().read_wide(STATOR_ESTIMATE.sensors), [*computed], computed
    )
    return new_predictions.join(imputed, READING_KEY, "left").select(
        *READING_KEY, *computed, "proba"
    )


def score_skipped_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score late-arriving readings missed by incremental scoring and return the new predictions."""
    fleet = Fleet(spark, data_dir)
    workspace = Workspace(spark, "score-skipped")
    workspace.copy_predictions(fleet)
    return scoring.score_skipped(
        spark, fleet.store_path, fleet.model_path, workspace.predictions
    )


def ingest_then_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the telemetry log, score the backlog and return the new predictions."""
    fleet = Fleet(spark, data_dir)
    workspace = Workspace(spark, "production-cycle")
    workspace.copy_store_and_predictions(fleet)
    return scoring.ingest_and_score(
        spark,
        fleet.scada_path,
        workspace.store,
        workspace.quarantine,
        fleet.model_path,
        workspace.predictions,
    )


def stored_forest_importances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deployed model's impurity-based feature importances."""
    return node_table.importances(
        node_table.read_nodes(spark, Fleet(spark, data_dir).model_path)
    )


def score_contributions(
    spark: SparkSession, data_dir: str, threshold: float = ALERT_THRESHOLD
) -> DataFrame:
    """Return per-feature contributions to each fault probability at or above `threshold`."""
    fleet = Fleet(spark, data_dir)
    model = node_table.NodeForest.load(spark, fleet.model_path)
    scored = model.score(feature_columns(fleet.records(), model.features))
    contributions = model.explain(scored.where(F.col("proba") >= threshold))
    return contributions.select(TURBINE_ID, "ts", "feature", "contribution", "proba")
