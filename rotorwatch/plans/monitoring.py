"""Model monitoring: evaluation against logged faults, and feature drift detection."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rotorwatch.functions.times import seconds_between, time_literal
from rotorwatch.operators.episodes import EPISODE, START
from rotorwatch.operators.joins import join_intervals
from rotorwatch.operators.rows import filter_to_period
from rotorwatch.operators.series import Series, running_sum, series_sum
from rotorwatch.plans.faults import label_faults
from rotorwatch.plans.quality import feature_values
from rotorwatch.schema import TURBINE_ID
from rotorwatch.session import materialize
from rotorwatch.settings import ALERT_THRESHOLD, CONTEXT_MARGIN, TRAINING_PERIOD, Period


def labelled_predictions(predictions: DataFrame, episodes: DataFrame) -> DataFrame:
    """Drop predictions without a `proba` and add the ground-truth label `is_fault`."""
    return label_faults(predictions.dropna(subset="proba"), episodes)


def _class_counts_by_probability(scored: DataFrame, keys: Sequence[str]) -> Series:
    """Count `faulty` and `normal` rows per distinct `proba`, ordered by ascending probability."""
    counts = scored.groupBy(*keys, "proba").agg(
        F.count_if(F.col("is_fault") == 1).alias("faulty"),
        F.count_if(F.col("is_fault") == 0).alias("normal"),
    )
    return Series.balanced(materialize(counts), keys, ["proba"])


def evaluate_predictions(scored: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the Brier score and ROC AUC of `proba` against `is_fault`, grouped by `keys`.

    AUC is the fraction of concordant (faulty, normal) pairs, with ties counted as half, and is null
    if either class is absent. It uses a cumulative count of normal rows to avoid enumerating pairs.
    """
    proba = F.col("proba")
    positives = F.col("faulty")
    negatives = F.col("normal")
    squared_error = positives * (proba - 1) * (proba - 1) + negatives * proba * proba
    concordant_pairs = F.sum(positives * (F.col("normal_so_far") - negatives / 2))
    total_pairs = F.sum(positives).cast("double") * F.sum(negatives)
    return (
        _class_counts_by_probability(scored, keys)
        .with_columns({"normal_so_far": running_sum(negatives)})
        .groupBy(*keys)
        .agg(
            F.sum(positives + negatives).alias("predictions"),
            F.sum(positives).alias("faulty"),
            (F.sum(squared_error) / F.sum(positives + negatives)).alias("brier"),
            F.try_divide(concordant_pairs, total_pairs).alias("auc"),
        )
    )


def threshold_curve(scored: DataFrame) -> DataFrame:
    """Compute precision and recall using each distinct `proba` as an inclusive alert threshold."""
    cumulative_counts = _class_counts_by_probability(scored, []).with_columns(
        {
            "faulty_so_far": running_sum("faulty"),
            "normal_so_far": running_sum("normal"),
            "all_faulty": series_sum("faulty"),
            "all_normal": series_sum("normal"),
        }
    )
    true_positives = F.col("all_faulty") - F.col("faulty_so_far") + F.col("faulty")
    false_positives = F.col("all_normal") - F.col("normal_so_far") + F.col("normal")
    return cumulative_counts.select(
        F.col("proba").alias("threshold"),
        true_positives.alias("true_alerts"),
        false_positives.alias("false_alerts"),
        (true_positives / (true_positives + false_positives)).alias("alert_precision"),
        F.try_divide(true_positives, "all_faulty").alias("alert_recall"),
    )


def episode_detection(
    predictions: DataFrame,
    episodes: DataFrame,
    threshold: float = ALERT_THRESHOLD,
    margin: timedelta = CONTEXT_MARGIN,
) -> DataFrame:
    """Find each episode's first alert, if any, and its lead time, looking back up to `margin`."""
    alert_ts = F.when(F.col("proba") >= threshold, F.col("ts"))
    detection_stats = (
        join_intervals(
            predictions.dropna(subset="proba"),
            episodes,
            [TURBINE_ID],
            "ts",
            before=margin,
        )
        .groupBy(TURBINE_ID, EPISODE)
        .agg(
            F.count("*").alias("predictions"),
            F.max("proba").alias("max_proba"),
            F.min(alert_ts).alias("first_alert_ts"),
        )
    )
    return (
        episodes.select(TURBINE_ID, EPISODE, START)
        .join(detection_stats, [TURBINE_ID, EPISODE], "left")
        .fillna(0, "predictions")
        .withColumn("lead_seconds", seconds_between("first_alert_ts", START))
    )


def feature_drift(records: DataFrame, period: Period = TRAINING_PERIOD) -> DataFrame:
    """Measure the drift between each feature's distribution within `period` and after it.

    `distance` is the Kolmogorov-Smirnov statistic, the maximum difference between the two empirical
    CDFs: 0 for identical distributions and 1 if they do not overlap. A high value indicates that
    the model needs retraining.
    """
    values = filter_to_period(feature_values(records), Period(period.start))
    is_after_period = F.col("ts") > time_literal(period.end)
    counts = values.groupBy("sensor", "num_value").agg(
        F.count_if(~is_after_period).alias("trained"),
        F.count_if(is_after_period).alias("later"),
    )
    cumulative_counts = Series.balanced(
        materialize(counts), ["sensor"], ["num_value"]
    ).with_columns(
        {
            "trained_so_far": running_sum("trained"),
            "later_so_far": running_sum("later"),
            "training_records": series_sum("trained"),
            "later_records": series_sum("later"),
        }
    )
    reference_cdf = F.try_divide("trained_so_far", "training_records")
    current_cdf = F.try_divide("later_so_far", "later_records")
    return cumulative_counts.groupBy("sensor", "training_records", "later_records").agg(
        F.max(F.abs(reference_cdf - current_cdf)).alias("distance")
    )
