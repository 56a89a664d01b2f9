"""Streaming tables for control room dashboards: current status and hourly sensor statistics."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rotorwatch import schema
from rotorwatch.functions.times import floor_time
from rotorwatch.functions.values import nan_to_null
from rotorwatch.operators.rows import filter_by_values
from rotorwatch.plans.status import CODE_COLUMNS
from rotorwatch.schema import FEATURES, TURBINE_ID
from rotorwatch.settings import HOUR
from rotorwatch.sources.logs import STATUS_LOG
from rotorwatch.sources.tables import TableLayout, collect_distinct_days
from rotorwatch.streaming.runner import read_parquet_stream, start
from rotorwatch.streaming.state import RevisedTable

_CURRENT_STATUS_LAYOUT = TableLayout(
    "turbine_id bigint, status_ts timestamp_ntz, line_id bigint, main_status int, sub_status int, "
    "status_text string, messages bigint",
    (TURBINE_ID,),
)
_HOURLY_STATS_LAYOUT = TableLayout(
    "turbine_id bigint, sensor string, hour_start timestamp_ntz, records bigint, missing bigint, "
    "min_value double, mean_value double, max_value double, value_sum double",
    (TURBINE_ID, "sensor", "hour_start"),
    "hour_start",
)


def status_table(spark: SparkSession, path: str) -> RevisedTable:
    """Return the output table of `track_status`."""
    return RevisedTable(spark, path, _CURRENT_STATUS_LAYOUT)


def track_status(
    spark: SparkSession,
    source_path: str,
    table_path: str,
    progress_path: str,
    every: timedelta | None = None,
) -> StreamingQuery:
    """Maintain the latest status per turbine. A late message never overwrites a newer one.

    The state is a single row per turbine, so this uses Spark's built-in streaming aggregation.
    """
    stream = read_parquet_stream(spark, source_path, STATUS_LOG.schema)
    table = status_table(spark, table_path).create()
    message = F.struct(
        F.col("ts").alias("status_ts"), "line_id", *CODE_COLUMNS, "status_text"
    )
    latest_status = (
        STATUS_LOG.valid(stream)
        .groupBy(TURBINE_ID)
        .agg(F.max(message).alias("latest"), F.count("*").alias("messages"))
        .select(TURBINE_ID, "latest.*", "messages")
    )

    def upsert_batch(updates: DataFrame, batch_id: int) -> None:
        if not table.write_batch(batch_id, updates):
            # Force evaluation: Spark commits the aggregation state only if the batch is computed.
            updates.write.format("noop").mode("append").save()

    return start(
        latest_status, upsert_batch, progress_path, every, output_mode="update"
    )


def hourly_stats_table(spark: SparkSession, path: str) -> RevisedTable:
    """Return the output table of `track_hours`."""
    return RevisedTable(spark, path, _HOURLY_STATS_LAYOUT)


def track_hours(
    spark: SparkSession,
    source_path: str,
    table_path: str,
    progress_path: str,
    every: timedelta | None = None,
) -> StreamingQuery:
    """Incrementally update the hourly minimum, mean and maximum per turbine and feature."""
    stream = read_parquet_stream(spark, source_path, schema.RECORDS_SCHEMA)
    table = hourly_stats_table(spark, table_path).create()
    key_columns = list(_HOURLY_STATS_LAYOUT.key)
    value = nan_to_null("num_value")

    def process_batch(records: DataFrame, batch_id: int) -> None:
        new_stats = filter_by_values(records, "sensor", FEATURES).select(
            TURBINE_ID,
            "sensor",
            floor_time("ts", HOUR).alias("hour_start"),
            F.lit(1).alias("records"),
            F.isnull(value).cast("int").alias("missing"),
            *(value.alias(name) for name in ("min_value", "max_value", "value_sum")),
            F.lit(True).alias("has_changed"),
        )
        existing_stats = table.before(batch_id, collect_distinct_days(records))
        hourly_stats = (
            new_stats.unionByName(existing_stats, allowMissingColumns=True)
            .groupBy(key_columns)
            .agg(
                *(
                    F.sum(name).alias(name)
                    for name in ("records", "missing", "value_sum")
                ),
                F.min("min_value").alias("min_value"),
                F.max("max_value").alias("max_value"),
                F.bool_or("has_changed").alias("has_changed"),
            )
        )
        mean = F.try_divide("value_sum", F.col("records") - F.col("missing"))
        table.write_batch(
            batch_id, hourly_stats.where("has_changed").withColumn("mean_value", mean)
        )

    return start(stream, process_batch, progress_path, every)
