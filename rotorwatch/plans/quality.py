"""Data quality metrics for the fleet: completeness, reconciliation and profiling."""

from collections.abc import Mapping
from datetime import timedelta
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rotorwatch.functions.times import count_ticks, interval, round_time
from rotorwatch.functions.values import count_nulls
from rotorwatch.operators.reshape import to_long
from rotorwatch.operators.rows import flag_errors, keep_first, filter_by_values
from rotorwatch.operators.timeline import (
    FIRST_TICK,
    LAST_TICK,
    TICK,
    find_gaps,
    split_spans,
    time_bounds,
)
from rotorwatch.schema import CLOCK_SENSOR, FEATURES, SENSORS, TEXT_SENSORS, TURBINE_ID
from rotorwatch.session import materialize
from rotorwatch.settings import DAY, QUANTILE_ACCURACY, READING_INTERVAL, SECOND

# 2**14 registers per HyperLogLog sketch give a standard error of 0.8%.
_SKETCH_BITS = 14


def source_bounds(sources: Mapping[str, DataFrame]) -> DataFrame:
    """Return the minimum, maximum and distinct count of `ts` per turbine and source."""
    timestamp_dfs = [
        df.select(TURBINE_ID, "ts").distinct().withColumn("table_name", F.lit(name))
        for name, df in sources.items()
    ]
    return (
        reduce(DataFrame.union, timestamp_dfs)
        .groupBy(TURBINE_ID, "table_name")
        .agg(
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
            F.count("*").alias("distinct_times"),
        )
    )


def data_gaps(
    readings: DataFrame, bucket_size: timedelta = READING_INTERVAL
) -> DataFrame:
    """Find runs of buckets with no logger time between each turbine's first and last reading."""
    buckets = materialize(
        readings.groupBy(TURBINE_ID, round_time("ts", bucket_size).alias(TICK)).agg(
            F.bool_or(F.isnotnull(CLOCK_SENSOR)).alias("is_observed")
        )
    )
    # Add a sentinel tick just outside each bound so that leading and trailing gaps are detected.
    padded_bounds = F.array(
        F.col(FIRST_TICK) - interval(bucket_size),
        F.col(LAST_TICK) + interval(bucket_size),
    )
    sentinels = time_bounds(buckets, [TURBINE_ID]).select(
        TURBINE_ID, F.explode(padded_bounds).alias(TICK)
    )
    observed = buckets.where("is_observed").select(TURBINE_ID, TICK)
    return find_gaps(observed.union(sentinels), [TURBINE_ID], bucket_size).select(
        TURBINE_ID,
        F.col(FIRST_TICK).alias("gap_start"),
        F.col(LAST_TICK).alias("gap_end"),
        count_ticks(FIRST_TICK, LAST_TICK, bucket_size).alias("buckets"),
    )


def daily_completeness(
    readings: DataFrame, bucket_size: timedelta = READING_INTERVAL
) -> DataFrame:
    """Return the fraction of buckets observed and the error and null counts per turbine and day."""
    count_columns = ["observed", "readings", "error_readings", "missing_cells"]
    daily_counts = materialize(
        flag_errors(readings)
        .groupBy(TURBINE_ID, round_time("ts", bucket_size).alias(TICK))
        .agg(
            F.max(F.isnotnull(CLOCK_SENSOR).cast("int")).alias("observed"),
            F.count("*").alias("readings"),
            F.sum("has_error").alias("error_readings"),
            F.sum(count_nulls(FEATURES)).alias("missing_cells"),
        )
        .groupBy(TURBINE_ID, F.to_date(TICK).alias("grid_date"))
        .agg(
            F.min(TICK).alias(FIRST_TICK),
            F.max(TICK).alias(LAST_TICK),
            *(F.sum(name).alias(name) for name in count_columns),
        )
    )
    bounds = daily_counts.groupBy(TURBINE_ID).agg(
        F.min(FIRST_TICK).alias(FIRST_TICK), F.max(LAST_TICK).alias(LAST_TICK)
    )
    calendar = split_spans(bounds, DAY, SECOND, "midnight").select(
        TURBINE_ID,
        F.to_date("midnight").alias("grid_date"),
        count_ticks(FIRST_TICK, LAST_TICK, bucket_size).alias("expected"),
    )
    return (
        calendar.join(daily_counts, [TURBINE_ID, "grid_date"], "left")
        .fillna(0, count_columns)
        .withColumn("completeness", F.try_divide("observed", "expected"))
        .select(
            TURBINE_ID,
            "grid_date",
            "expected",
            "observed",
            "completeness",
            *count_columns[1:],
        )
    )


def reconcile(readings: DataFrame, records: DataFrame) -> DataFrame:
    """Count log-only, store-only, matching and mismatched records per turbine and sensor."""
    join_keys = ["ts", TURBINE_ID, "sensor"]
    is_text = F.col("sensor").isin(*TEXT_SENSORS)
    value = F.struct(
        F.when(~is_text, F.col("num_value")), F.when(is_text, F.col("text_value"))
    )
    log_records = to_long(
        keep_first(readings, [TURBINE_ID, "ts"], ["line_id"]), SENSORS
    )
    # Structs are compared field by field, with null fields treated as equal.
    raw, stored = F.col("raw"), F.col("stored")
    return (
        log_records.select(*join_keys, value.alias("raw"))
        .join(records.select(*join_keys, value.alias("stored")), join_keys, "full")
        .groupBy(TURBINE_ID, "sensor")
        .agg(
            F.count_if(stored.isNull()).alias("only_raw"),
            F.count_if(raw.isNull()).alias("only_store"),
            F.count_if(raw == stored).alias("agreeing"),
            F.count_if(raw != stored).alias("differing"),
        )
    )


def feature_values(records: DataFrame) -> DataFrame:
    """Filter records to model features with a non-null value."""
    return filter_by_values(records, "sensor", FEATURES).dropna(subset="num_value")


def sensor_ranges(records: DataFrame) -> DataFrame:
    """Compute approximate quantiles per turbine and feature from sketches merged across tasks."""
    percentiles = {"p01": 0.01, "p50": 0.5, "p99": 0.99}
    estimates = F.percentile_approx(
        "num_value", list(percentiles.values()), QUANTILE_ACCURACY
    )
    return (
        feature_values(records)
        .groupBy(TURBINE_ID, "sensor")
        .agg(
            F.count("*").alias("records"),
            *(estimates[index].alias(name) for index, name in enumerate(percentiles)),
        )
    )


def sensor_cardinality(records: DataFrame) -> DataFrame:
    """Return the record, null and approximate distinct counts per turbine and sensor."""
    is_text = F.col("sensor").isin(*TEXT_SENSORS)
    value_hash = F.when(
        is_text & F.isnotnull("text_value"), F.xxhash64("text_value")
    ).when(~is_text & F.isnotnull("num_value"), F.xxhash64("num_value"))
    sketch = F.hll_sketch_agg("fingerprint", _SKETCH_BITS)
    return (
        records.withColumn("fingerprint", value_hash)
        .groupBy(TURBINE_ID, "sensor")
        .agg(
            F.count("*").alias("records"),
            F.count_if(F.isnull("fingerprint")).alias("missing"),
            F.hll_sketch_estimate(sketch).alias("distinct_values"),
        )
    )
