"""Jobs that append fault probabilities to the prediction table.

Progress is derived from the prediction table itself. Each run commits atomically, so a failed run
never advances a turbine's watermark past readings whose predictions were not written.
"""

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rotorwatch.functions.times import time_literal
from rotorwatch.jobs.ingest import merge_delivery
from rotorwatch.models.loading import load_model
from rotorwatch.operators.joins import broadcast_if_small, join_lookup, filter_by_keys
from rotorwatch.plans.features import (
    ComputedFeatures,
    feature_columns,
    latest_prediction_times,
    source_sensors,
)
from rotorwatch.schema import CLOCK_SENSOR, TURBINE_ID, require_sensors, text_sensors
from rotorwatch.session import materialize
from rotorwatch.settings import SCORING_ORIGIN, Period
from rotorwatch.sources.backlog import Backlog
from rotorwatch.sources.store import READING_KEY, PredictionTable, SensorStore
from rotorwatch.sources.tables import collect_distinct_days


def score_pending(
    spark: SparkSession,
    store_path: str,
    model_path: str,
    predictions_path: str,
    origin: datetime = SCORING_ORIGIN,
    computed: ComputedFeatures | None = None,
) -> DataFrame:
    """Score the readings between each turbine's latest prediction and its latest logger time.

    Returns the predictions added by this run. Turbines with no predictions start at `origin`.
    `computed` features override stored series of the same name. Runs are incremental, reading
    only the data added since the previous run and the days with pending readings.
    """
    run = _ScoringRun(spark, store_path, model_path, predictions_path, computed)
    start_ts = time_literal(origin)
    watermark = F.col("mark")

    def is_new(ts_col: str) -> Column:
        return F.coalesce(F.col(ts_col) > watermark, F.col(ts_col) >= start_ts)

    is_pending = (F.coalesce(watermark, start_ts) < F.col("clock")) & is_new(
        "anchored_until"
    )
    return run.score_backlog(f"from {origin}", is_pending, F.col("clock"), is_new("ts"))


def score_arrivals(
    spark: SparkSession,
    store_path: str,
    model_path: str,
    predictions_path: str,
    computed: ComputedFeatures | None = None,
) -> DataFrame:
    """Score the same readings as `score_pending`, plus late-arriving readings of any age.

    Returns the predictions added by this run. Only days with new records are read.
    """
    run = _ScoringRun(spark, store_path, model_path, predictions_path, computed)
    end_ts = F.greatest("clock", "mark")
    return run.score_backlog("all", F.isnotnull("anchored_until"), end_ts, F.lit(True))


def score_skipped(
    spark: SparkSession,
    store_path: str,
    model_path: str,
    predictions_path: str,
    since: datetime | None = None,
    computed: ComputedFeatures | None = None,
) -> DataFrame:
    """Backfill predictions for late-arriving readings older than their turbine's watermark.

    Returns the predictions added by this run. If `since` is set, older data is not read; a later
    run without `since` still picks up those readings.
    """
    run = _ScoringRun(spark, store_path, model_path, predictions_path, computed)
    period = Period(since) if since else None
    predictions_df = run.predictions.read(period)
    watermarks_df = materialize(latest_prediction_times(predictions_df))
    late_df = materialize(
        join_lookup(
            run.store.read_sensors([run.anchor], period),
            watermarks_df,
            [TURBINE_ID],
            "ts",
        )
        .where(F.col("ts") < F.col("scored_until"))
        .select(READING_KEY)
        .join(predictions_df, READING_KEY, "left_anti")
    )
    days = collect_distinct_days(late_df)
    return run.predictions.read_load(
        run.score(filter_by_keys(run.store.read(days), late_df), days)
    )


def ingest_and_score(
    spark: SparkSession,
    delivery_path: str,
    store_path: str,
    quarantine_path: str,
    model_path: str,
    predictions_path: str,
    computed: ComputedFeatures | None = None,
) -> DataFrame:
    """Run one production cycle: merge a delivery into the store, then score pending readings.

    Both stages insert only missing rows, so the cycle is safe to retry after a failure at any step.
    """
    merge_delivery(spark, delivery_path, store_path, quarantine_path)
    return score_pending(
        spark, store_path, model_path, predictions_path, computed=computed
    )


class _ScoringRun:
    """The model and tables for one scoring run.

    The model's first sensor is the anchor: a reading exists wherever that sensor has a record.
    """

    def __init__(
        self,
        spark: SparkSession,
        store_path: str,
        model_path: str,
        predictions_path: str,
        computed: ComputedFeatures | None,
    ) -> None:
        self.model = load_model(spark, model_path)
        self.computed = computed
        self.store = SensorStore(spark, store_path)
        sensors = source_sensors(self.model.features, computed)
        # Predictions are immutable, so fail on a missing sensor rather than score it as null.
        if catalog := self.store.kept_catalog():
            require_sensors(catalog, [CLOCK_SENSOR, *sensors], "scoring")
        self.anchor = sensors[0]
        self.predictions = PredictionTable(spark, predictions_path).create()

    def score_backlog(
        self, scope: str, day_filter: Column, end_ts: Column, row_filter: Column
    ) -> DataFrame:
        """Score readings up to `end_ts` that match `row_filter`, on days matching `day_filter`."""
        backlog = Backlog(self.store, self.predictions, self.anchor, scope)
        pending_days_df = backlog.days.where(
            day_filter & (F.col("day") <= F.to_date(end_ts))
        )
        days = collect_distinct_days(pending_days_df, "day")
        records_df = self.store.read(days).withColumn("day", F.to_date("ts"))
        records_df = records_df.join(
            broadcast_if_small(pending_days_df), [TURBINE_ID, "day"]
        )
        load_id = self.score(
            records_df.where(row_filter & (F.col("ts") <= end_ts)), days
        )
        backlog.note(load_id)
        return self.predictions.read_load(load_id)

    def score(self, records_df: DataFrame, days: Sequence[date]) -> int:
        """Append predictions for the unscored readings in `records_df` and return the load id."""
        text_cols = text_sensors(self.store.catalog())
        features_df = feature_columns(
            records_df, self.model.features, self.computed, text_cols
        )
        load_id = self.predictions.next_load()
        scored_df = self.model.score(self.predictions.absent(features_df, days))
        self.predictions.append(scored_df, load_id, days)
        return load_id
