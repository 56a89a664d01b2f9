"""Diagnostics on sensor and controller data around faults, and the current state of the fleet."""

from datetime import timedelta
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rotorwatch.functions.times import seconds_between
from rotorwatch.functions.values import nan_to_null
from rotorwatch.operators.episodes import END, EPISODE, START
from rotorwatch.operators.joins import join_intervals, join_lookup
from rotorwatch.operators.reshape import to_wide
from rotorwatch.operators.rows import flag_errors, keep_last
from rotorwatch.plans.faults import label_faults
from rotorwatch.plans.quality import feature_values
from rotorwatch.plans.status import CODE_COLUMNS
from rotorwatch.schema import TURBINE_ID
from rotorwatch.session import materialize
from rotorwatch.settings import CONTEXT_MARGIN

# Power curves conventionally use wind speed bins of 0.5 m/s.
WIND_BIN_WIDTH = 0.5


def rows_around_episodes(
    df: DataFrame, episodes: DataFrame, margin: timedelta = CONTEXT_MARGIN
) -> DataFrame:
    """Return rows within `margin` of an episode, with a `phase` of before, during or after."""
    ts = F.col("ts")
    phase = (
        F.when(ts < F.col(START), "before")
        .when(ts > F.col(END), "after")
        .otherwise("during")
    )
    joined = join_intervals(
        df, episodes, [TURBINE_ID], "ts", before=margin, after=margin
    )
    return joined.withColumn("phase", phase)


def status_around_episodes(statuses: DataFrame, episodes: DataFrame) -> DataFrame:
    """Return the status messages around each episode, with their offset from the episode start."""
    return rows_around_episodes(statuses, episodes).select(
        "line_id",
        TURBINE_ID,
        EPISODE,
        "ts",
        "phase",
        seconds_between(START, "ts").alias("offset_seconds"),
        *CODE_COLUMNS,
        "status_text",
    )


def sensor_stats_by_phase(records: DataFrame, episodes: DataFrame) -> DataFrame:
    """Compute each feature's mean, min and max before, during and after each episode."""
    return (
        rows_around_episodes(feature_values(records), episodes)
        .groupBy(TURBINE_ID, EPISODE, "sensor", "phase")
        .agg(
            F.count("*").alias("records"),
            F.avg("num_value").alias("mean_value"),
            F.min("num_value").alias("min_value"),
            F.max("num_value").alias("max_value"),
        )
    )


def fault_profile(records: DataFrame, episodes: DataFrame) -> DataFrame:
    """Compute fleet-wide summary statistics per feature for faulty and normal operation."""
    return (
        label_faults(feature_values(records), episodes)
        .groupBy("sensor", "is_fault")
        .agg(
            F.count("*").alias("records"),
            F.avg("num_value").alias("mean_value"),
            F.stddev_samp("num_value").alias("stddev_value"),
            F.min("num_value").alias("min_value"),
            F.max("num_value").alias("max_value"),
        )
    )


def error_flag_agreement(readings: DataFrame, episodes: DataFrame) -> DataFrame:
    """Compute a per-turbine confusion matrix of the readings' error flag against fault log labels."""
    deduplicated = (
        flag_errors(readings)
        .groupBy(TURBINE_ID, "ts")
        .agg(F.min_by("has_error", "line_id").alias("has_error"))
    )
    has_error = F.col("has_error") == 1
    is_fault = F.col("is_fault") == 1
    return (
        label_faults(deduplicated, episodes)
        .groupBy(TURBINE_ID)
        .agg(
            F.count_if(has_error & is_fault).alias("error_and_fault"),
            F.count_if(has_error & ~is_fault).alias("error_only"),
            F.count_if(~has_error & is_fault).alias("fault_only"),
            F.count_if(~has_error & ~is_fault).alias("neither"),
        )
    )


def _bin_by_wind_speed(records: DataFrame, bin_width: float) -> DataFrame:
    """Return `wind_speed`, rounded to the nearest bin, and `power` for readings that have both."""
    wide = to_wide(
        records, [TURBINE_ID, "ts"], ["wec_ava_windspeed", "grid_power"]
    ).dropna()
    # Round half up via `rint`, which unlike `floor` stays a double however large the value is.
    shifted = F.col("wec_ava_windspeed") / bin_width + 0.5
    rounded = F.rint(shifted)
    wind_speed = (rounded - (rounded > shifted).cast("int")) * bin_width
    power = F.col("grid_power").alias("power")
    return wide.select(TURBINE_ID, "ts", wind_speed.alias("wind_speed"), power)


def energy_loss(
    records: DataFrame, episodes: DataFrame, bin_width: float = WIND_BIN_WIDTH
) -> DataFrame:
    """Estimate the energy lost in each episode relative to the fleet's fault-free power curve.

    Expected and produced energy are each the mean power over the episode's readings multiplied by
    its duration. Both are null for episodes without readings.
    """
    episodes = materialize(episodes)
    is_finite = (F.abs("wind_speed") < float("inf")) & (F.abs("power") < float("inf"))
    bin_totals = materialize(
        label_faults(_bin_by_wind_speed(records, bin_width).where(is_finite), episodes)
        .groupBy(TURBINE_ID, EPISODE, "wind_speed")
        .agg(F.count("*").alias("count"), F.sum("power").alias("power"))
    )
    fault_free_bins = bin_totals.where(F.isnull(EPISODE)).groupBy("wind_speed")
    reading_count = F.sum("count")
    baseline_curve = materialize(
        fault_free_bins.agg((F.sum("power") / reading_count).alias("usual_power"))
    )
    episode_means = (
        join_lookup(
            bin_totals.where(F.isnotnull(EPISODE)),
            baseline_curve,
            ["wind_speed"],
            TURBINE_ID,
        )
        .groupBy(TURBINE_ID, EPISODE)
        .agg(
            reading_count.alias("readings"),
            (F.sum(F.col("count") * F.col("usual_power")) / reading_count).alias(
                "expected"
            ),
            (F.sum("power") / reading_count).alias("produced"),
        )
    )
    fault_seconds = seconds_between(START, END)
    expected_kwh, produced_kwh = (
        F.col(name) * fault_seconds / 3600 for name in ("expected", "produced")
    )
    return episodes.join(episode_means, [TURBINE_ID, EPISODE], "left").select(
        TURBINE_ID,
        EPISODE,
        fault_seconds.alias("fault_seconds"),
        F.coalesce("readings", F.lit(0)).alias("readings"),
        expected_kwh.alias("expected_kwh"),
        produced_kwh.alias("produced_kwh"),
        (expected_kwh - produced_kwh).alias("lost_kwh"),
    )


def power_curve(
    records: DataFrame, episodes: DataFrame, bin_width: float = WIND_BIN_WIDTH
) -> DataFrame:
    """Compare each turbine's mean fault-free power per wind speed bin with the fleet mean.

    A `relative_power` consistently below 1 indicates wear that no alarm reports, such as blade
    erosion.
    """
    turbine_curves = materialize(
        label_faults(_bin_by_wind_speed(records, bin_width), episodes)
        .where(F.col("is_fault") == 0)
        .groupBy(TURBINE_ID, "wind_speed")
        .agg(F.count("*").alias("readings"), F.avg("power").alias("mean_power"))
    )
    fleet_power = F.sum(F.col("readings") * F.col("mean_power")) / F.sum("readings")
    fleet_curve = materialize(
        turbine_curves.groupBy("wind_speed").agg(fleet_power.alias("fleet_power"))
    )
    return join_lookup(turbine_curves, fleet_curve, ["wind_speed"], TURBINE_ID).select(
        *turbine_curves.columns,
        "fleet_power",
        F.try_divide("mean_power", "fleet_power").alias("relative_power"),
    )


def fleet_snapshot(
    records: DataFrame, statuses: DataFrame, faults: DataFrame, predictions: DataFrame
) -> DataFrame:
    """Return one row per turbine with its latest reading time, status, fault and fault probability."""
    latest_by_source = [
        records.groupBy(TURBINE_ID).agg(F.max("ts").alias("reading_ts")),
        keep_last(
            statuses.select(TURBINE_ID, "ts", "line_id", *CODE_COLUMNS),
            [TURBINE_ID],
            ["ts", "line_id"],
        )
        .withColumnRenamed("ts", "status_ts")
        .drop("line_id"),
        keep_last(faults, [TURBINE_ID], ["ts", "line_id"]).select(
            TURBINE_ID, F.col("ts").alias("fault_ts"), "fault"
        ),
        predictions.groupBy(TURBINE_ID).agg(
            F.max("ts").alias("proba_ts"),
            nan_to_null(F.max_by("proba", "ts")).alias("proba"),
        ),
    ]
    unioned = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), latest_by_source
    )
    agg_exprs = [
        F.max(column).alias(column)
        for column in unioned.columns
        if column != TURBINE_ID
    ]
    return unioned.groupBy(TURBINE_ID).agg(*agg_exprs)
