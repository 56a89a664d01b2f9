"""Alerts on ordered streams: runs of high fault probability, and late-arriving readings.

State between batches is one row per turbine. It is prepended to the turbine's new rows, so each
batch is an ordinary series computation. Unlike a per-key state function, this can distribute a
high-volume turbine across many tasks.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rotorwatch import schema
from rotorwatch.functions.times import seconds_between
from rotorwatch.operators.episodes import END, START
from rotorwatch.operators.series import (
    Series,
    running_max_before,
    running_sum,
    series_sum,
)
from rotorwatch.schema import TURBINE_ID
from rotorwatch.session import meanwhile
from rotorwatch.settings import ALERT_THRESHOLD
from rotorwatch.sources.logs import SCADA_LOG
from rotorwatch.sources.tables import TableLayout
from rotorwatch.streaming.runner import read_parquet_stream, start
from rotorwatch.streaming.state import BatchTable, RevisedTable

_ALERTS_LAYOUT = TableLayout(
    "turbine_id bigint, start_ts timestamp_ntz, end_ts timestamp_ntz, predictions bigint, "
    "max_proba double, is_open boolean",
    (TURBINE_ID, START),
)
_LATE_READINGS_LAYOUT = TableLayout(
    "line_id bigint, turbine_id bigint, ts timestamp_ntz, high_water_ts timestamp_ntz, "
    "late_seconds bigint",
    ("line_id",),
)
_WATERMARKS_LAYOUT = TableLayout("turbine_id bigint, ts timestamp_ntz", (TURBINE_ID,))


def alert_table(spark: SparkSession, path: str) -> RevisedTable:
    """Return the output table of `track_alerts`."""
    return RevisedTable(spark, path, _ALERTS_LAYOUT)


def track_alerts(
    spark: SparkSession,
    source_path: str,
    table_path: str,
    progress_path: str,
    every: timedelta | None = None,
    threshold: float = ALERT_THRESHOLD,
) -> StreamingQuery:
    """Maintain one alert per run of consecutive predictions at or above `threshold`.

    Each turbine's predictions must arrive in time order. Only a lower probability closes an alert.
    """
    stream = read_parquet_stream(spark, source_path, schema.PREDICTIONS_SCHEMA)
    alerts = alert_table(spark, table_path).create()
    is_below_threshold = F.col("max_proba") < threshold

    def process_batch(predictions: DataFrame, batch_id: int) -> None:
        # Every batch rewrites all open alerts, so only the previous load needs to be read.
        open_alerts = alerts.read_load(batch_id - 1).where("is_open")
        new_rows = predictions.dropna(subset="proba").select(
            TURBINE_ID,
            F.col("ts").alias(START),
            F.col("ts").alias(END),
            F.lit(1).alias("predictions"),
            F.col("proba").alias("max_proba"),
        )
        combined = new_rows.union(open_alerts.select(new_rows.columns))
        low_flag = is_below_threshold.cast("int")
        runs = (
            Series.balanced(combined, [TURBINE_ID], [START])
            .with_columns(
                {"lows_before": running_sum(low_flag), "lows": series_sum(low_flag)}
            )
            .where(~is_below_threshold)
            .groupBy(TURBINE_ID, "lows_before", "lows")
            .agg(
                F.min(START).alias(START),
                F.max(END).alias(END),
                F.sum("predictions").alias("predictions"),
                F.max("max_proba").alias("max_proba"),
            )
        )
        alerts.write_batch(
            batch_id, runs.withColumn("is_open", F.col("lows_before") == F.col("lows"))
        )

    return start(stream, process_batch, progress_path, every)


def late_reading_table(spark: SparkSession, path: str) -> BatchTable:
    """Return the output table of `flag_late_readings`."""
    return BatchTable(spark, path, _LATE_READINGS_LAYOUT)


def flag_late_readings(
    spark: SparkSession,
    source_path: str,
    table_path: str,
    progress_path: str,
    every: timedelta | None = None,
) -> StreamingQuery:
    """Flag readings older than their turbine's high-water mark, since scoring can miss them."""
    stream = read_parquet_stream(spark, source_path, SCADA_LOG.schema)
    late_table = late_reading_table(spark, table_path).create()
    watermark_table = RevisedTable(
        spark, f"{progress_path}/marks", _WATERMARKS_LAYOUT
    ).create()

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Watermark rows have a null line id, so they sort before their turbine's new lines.
        previous_watermarks = watermark_table.read_load(batch_id - 1).select(
            TURBINE_ID, "ts"
        )
        combined = batch_df.unionByName(previous_watermarks, allowMissingColumns=True)
        new_watermarks = combined.groupBy(TURBINE_ID).agg(F.max("ts").alias("ts"))
        with meanwhile(
            spark, lambda: watermark_table.write_batch(batch_id, new_watermarks)
        ):
            late_table.write_batch(batch_id, _find_late_readings(combined))

    readings = SCADA_LOG.valid(stream).select("line_id", TURBINE_ID, "ts")
    return start(readings, process_batch, progress_path, every)


def _find_late_readings(readings: DataFrame) -> DataFrame:
    return (
        Series.balanced(readings, [TURBINE_ID], ["line_id"])
        .with_columns({"high_water_ts": running_max_before("ts")})
        .where(F.col("ts") < F.col("high_water_ts"))
        .withColumn("late_seconds", seconds_between("ts", "high_water_ts"))
    )
