"""Experiments for evaluating and tuning the fault model.

Each takes materialized examples with `ts`, the features and `is_fault`. Consecutive readings are
nearly identical, so to avoid leakage examples are held out by time or by turbine, never at random.
"""

from collections.abc import Sequence
from dataclasses import replace
from functools import partial, reduce

from pyspark.ml.feature import StringIndexer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rotorwatch.models.forest import Forest, ForestSettings
from rotorwatch.operators.joins import join_lookup
from rotorwatch.operators.rows import filter_after_period, filter_to_period
from rotorwatch.operators.windows import add_row_number
from rotorwatch.plans.monitoring import evaluate_predictions
from rotorwatch.schema import FEATURES, TURBINE_ID
from rotorwatch.session import materialize, run_concurrently, create_small_dataframe
from rotorwatch.settings import TRAINING_PERIOD, Period

FAULT_FOREST_SETTINGS = ForestSettings()
# Diagnosis trains only on the few readings inside fault episodes, so nodes must be small.
DIAGNOSIS_FOREST_SETTINGS = ForestSettings(trees=50, min_split=4)


def score_holdout(
    examples: DataFrame,
    label_col: str = "is_fault",
    period: Period = TRAINING_PERIOD,
    settings: ForestSettings = FAULT_FOREST_SETTINGS,
) -> DataFrame:
    """Train on `period` to predict `label_col`, and score only the examples after that period."""
    forest = Forest.fit(
        filter_to_period(examples, period), FEATURES, settings, label_col
    )
    return forest.score(filter_after_period(examples, period)).select(
        TURBINE_ID, "ts", label_col, "proba"
    )


def cross_validate(
    examples: DataFrame,
    num_folds: int = 3,
    settings: ForestSettings = FAULT_FOREST_SETTINGS,
) -> DataFrame:
    """Assign turbines to folds round-robin; score each fold with a forest trained on the others."""
    turbines = materialize(examples.select(TURBINE_ID).distinct())
    nonempty_folds = range(min(num_folds, turbines.count()))
    if len(nonempty_folds) < 2:
        raise ValueError(
            "cross-validation needs at least two folds, and examples of two turbines"
        )
    numbered = add_row_number(turbines, [], [TURBINE_ID], "turbine_no")
    turbine_folds = numbered.select(
        TURBINE_ID, F.pmod("turbine_no", F.lit(num_folds)).cast("int").alias("fold")
    )
    examples = join_lookup(examples, materialize(turbine_folds), [TURBINE_ID], "ts")

    def score_fold(fold: int) -> DataFrame:
        forest = Forest.fit(examples.where(F.col("fold") != fold), FEATURES, settings)
        return forest.score(examples.where(F.col("fold") == fold))

    scored = run_concurrently(
        examples.sparkSession, [partial(score_fold, n) for n in nonempty_folds]
    )
    return reduce(DataFrame.union, scored).select(
        TURBINE_ID, "ts", "fold", "is_fault", "proba"
    )


def _compute_roc_aucs(
    forests: Sequence[Forest], holdout_df: DataFrame
) -> list[float | None]:
    """Return each forest's exact ROC AUC on `holdout_df`, or None if a class is missing."""
    scored = [
        forest.score(holdout_df).select(
            F.lit(i).alias("candidate"), "proba", "is_fault"
        )
        for i, forest in enumerate(forests)
    ]
    metrics = evaluate_predictions(reduce(DataFrame.union, scored), ["candidate"])
    aucs = dict(metrics.select("candidate", "auc").collect())
    return [aucs.get(i) for i in range(len(forests))]


def tune_depth(
    examples: DataFrame,
    depths: Sequence[int],
    period: Period = TRAINING_PERIOD,
    settings: ForestSettings = FAULT_FOREST_SETTINGS,
) -> tuple[DataFrame, Forest]:
    """Return a report with a row per max depth, and the forest with the best AUC after `period`.

    On a tie, the shallowest forest is marked `chosen`.
    """
    spark, depths = examples.sparkSession, sorted(set(depths))
    train_df = filter_to_period(examples, period)
    holdout_df = filter_after_period(examples, period)
    fit_jobs = [
        partial(Forest.fit, train_df, FEATURES, replace(settings, max_depth=d))
        for d in depths
    ]
    forests = run_concurrently(spark, fit_jobs)
    aucs = _compute_roc_aucs(forests, holdout_df)
    best_idx = max(range(len(depths)), key=lambda i: aucs[i] or 0.0)
    row_counts = train_df.count(), holdout_df.count()
    report = create_small_dataframe(
        spark,
        [
            (depth, *row_counts, aucs[i], i == best_idx)
            for i, depth in enumerate(depths)
        ],
        "max_depth int, train_examples bigint, test_examples bigint, auc double, chosen boolean",
    )
    return report, forests[best_idx]


def eliminate_features(
    examples: DataFrame,
    features: Sequence[str] = FEATURES,
    tolerance: float = 0.01,
    period: Period = TRAINING_PERIOD,
    settings: ForestSettings = FAULT_FOREST_SETTINGS,
) -> DataFrame:
    """Run recursive feature elimination, dropping the least important feature until one remains.

    Returns a row per fit with its `sensors`, the `weakest` of them, and the ROC AUC after `period`.
    The smallest feature set whose AUC is within `tolerance` of the best is marked `chosen`. If the
    AUC is undefined, the full set is chosen.
    """
    train_df = filter_to_period(examples, period)
    remaining = list(features)
    forests, steps = [], []
    while remaining:
        forests.append(Forest.fit(train_df, remaining, settings))
        least_important, importance = min(
            forests[-1].importances().items(), key=lambda item: item[1]
        )
        steps.append((len(remaining), ",".join(remaining), least_important, importance))
        remaining.remove(least_important)

    aucs = _compute_roc_aucs(forests, filter_after_period(examples, period))
    chosen_idx = 0
    if None not in aucs:
        chosen_idx = max(
            i for i, auc in enumerate(aucs) if auc >= max(aucs) - tolerance
        )
    return create_small_dataframe(
        examples.sparkSession,
        [(*step, aucs[i], i == chosen_idx) for i, step in enumerate(steps)],
        "sensor_count int, sensors string, weakest string, weakest_importance double, "
        "auc double, chosen boolean",
    )


def diagnose(
    examples: DataFrame,
    period: Period = TRAINING_PERIOD,
    settings: ForestSettings = DIAGNOSIS_FOREST_SETTINGS,
) -> DataFrame:
    """Train an `actual_fault` classifier on `period`; add `predicted_fault` to later examples."""
    train_df = filter_to_period(examples, period)
    holdout_df = filter_after_period(examples, period)
    if train_df.isEmpty():
        predictions = holdout_df.withColumn("class_name", F.lit(None).cast("string"))
    else:
        indexer = StringIndexer(inputCol="actual_fault", outputCol="code_no").fit(
            train_df
        )
        fault_codes = indexer.labelsArray[0]
        forest = Forest.fit(
            indexer.transform(train_df), FEATURES, settings, "code_no", len(fault_codes)
        )
        predictions = forest.classify(holdout_df, fault_codes)
    predicted_fault = F.col("class_name").alias("predicted_fault")
    return predictions.select(TURBINE_ID, "ts", "actual_fault", predicted_fault)
