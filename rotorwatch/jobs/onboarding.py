"""End-to-end onboarding jobs that turn a fleet's raw files into fault probabilities."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rotorwatch.jobs.ingest import FAULT_TABLE, STATUS_TABLE, ingest_uploads
from rotorwatch.jobs.scoring import score_arrivals
from rotorwatch.jobs.training import publish_model
from rotorwatch.models.forest import NoExamplesError
from rotorwatch.models.loading import load_model
from rotorwatch.operators.joins import join_as_of
from rotorwatch.operators.rows import keep_first, filter_after_period
from rotorwatch.operators.windows import forward_fill
from rotorwatch.plans.faults import episodes, label_faults
from rotorwatch.plans.status import RECORD_ID, add_record_ids
from rotorwatch.schema import (
    CLOCK_SENSOR,
    ERROR_SENSOR,
    HAS_MISSING,
    TURBINE_ID,
    numeric_sensors,
)
from rotorwatch.session import materialize, run_concurrently
from rotorwatch.settings import TRAINING_PERIOD, Period
from rotorwatch.sources.logs import FAULT_LOG, SCADA_LOG, STATUS_LOG
from rotorwatch.sources.store import READING_KEY, PredictionTable, SensorStore
from rotorwatch.sources.tables import TableLayout, Table, publish
from rotorwatch.sources.turbine_files import FILE_NAMES, read_turbine_folders

# The store holds all numbers as doubles. This table keeps the two logger fields at full precision.
READING_TABLE = TableLayout(
    "turbine_id bigint, ts timestamp_ntz, logger_time bigint, error_code bigint",
    (TURBINE_ID, "ts"),
    "ts",
)


def import_turbines(
    spark: SparkSession,
    turbines_path: str,
    store_path: str,
    logs_path: str,
    quarantine_path: str,
    model_path: str,
    predictions_path: str,
) -> DataFrame:
    """Import each turbine's folder of three CSV files and score the readings.

    Overwrites the store and its inferred catalog, the quarantine, and the typed `readings`,
    `status` and `faults` tables under `logs_path`. Only missing predictions are appended, so the
    job is idempotent. Returns every reading with its probability, the status as of its timestamp
    and whether it falls within a fault episode.
    """
    readers = [
        partial(read_turbine_folders, spark, turbines_path, log) for log in FILE_NAMES
    ]
    raw_logs = dict(zip(FILE_NAMES, run_concurrently(spark, readers)))
    rejected_df = reduce(
        DataFrame.union, [log.rejects(raw_logs[log]) for log in raw_logs]
    )

    telemetry_df = SCADA_LOG.valid(raw_logs[SCADA_LOG])
    reading_table = Table(spark, f"{logs_path}/readings", READING_TABLE)
    status_table = Table(spark, f"{logs_path}/status", STATUS_TABLE)
    fault_table = Table(spark, f"{logs_path}/faults", FAULT_TABLE)
    write_tasks = [
        lambda: SensorStore(spark, store_path).replace_readings(telemetry_df),
        lambda: reading_table.replace(_extract_logger_fields(telemetry_df)),
        lambda: status_table.replace(
            add_record_ids(STATUS_LOG.valid(raw_logs[STATUS_LOG]))
        ),
        lambda: fault_table.replace(FAULT_LOG.valid(raw_logs[FAULT_LOG])),
        lambda: publish(rejected_df, quarantine_path),
    ]
    run_concurrently(spark, write_tasks)
    score_arrivals(spark, store_path, model_path, predictions_path)

    predictions_df = PredictionTable(spark, predictions_path).read()
    scored_df = reading_table.read().join(predictions_df, READING_KEY, "left")
    scored_df = materialize(scored_df.withColumn(RECORD_ID, F.lit(0).cast("bigint")))
    status_df = status_table.read().select(*READING_KEY, RECORD_ID, "main_status")
    enriched_df = join_as_of(
        scored_df, status_df, [TURBINE_ID], "ts", RECORD_ID, "status"
    )
    return label_faults(enriched_df, episodes(fault_table.read())).select(
        *reading_table.columns,
        "proba",
        f"status.{RECORD_ID}",
        "status.main_status",
        "is_fault",
    )


def _extract_logger_fields(df: DataFrame) -> DataFrame:
    fields = [
        (F.col(name) if name in df.columns else F.lit(None))
        .try_cast("bigint")
        .alias(name)
        for name in (CLOCK_SENSOR, ERROR_SENSOR)
    ]
    return keep_first(
        df.select("line_id", *READING_KEY, *fields), READING_KEY, ["line_id"]
    )


def train_on_uploads(
    spark: SparkSession,
    uploads_path: str,
    fault_path: str,
    store_path: str,
    quarantine_path: str,
    model_path: str,
    period: Period = TRAINING_PERIOD,
) -> DataFrame:
    """Ingest uploaded CSV files, train on their sensors and score the readings after `period`.

    The features are the catalog's numeric sensors that have a value in `period`, excluding the
    logger's clock and error code. Missing values are forward-filled. If there are no training
    examples, no model is published and every probability is null.
    """
    fault_df = FAULT_LOG.read(spark, fault_path)
    ingest_uploads(spark, uploads_path, store_path, quarantine_path)
    store = SensorStore(spark, store_path)
    catalog = store.catalog()
    sensors = (
        store.read(period)
        .dropna(subset="num_value")
        .select("sensor")
        .distinct()
        .collect()
    )
    features = {sensor for (sensor,) in sensors}.intersection(numeric_sensors(catalog))
    features = sorted(features - {CLOCK_SENSOR, ERROR_SENSOR})

    readings_df = store.read_wide([CLOCK_SENSOR, *features], keep_all_keys=True)
    readings_df = materialize(
        readings_df.withColumn("line_id", F.lit(0).cast("bigint"))
    )
    filled_df = forward_fill(
        readings_df, [TURBINE_ID], ["ts"], [CLOCK_SENSOR, *features]
    )
    holdout_df = filter_after_period(filled_df, period).withColumn(
        HAS_MISSING, F.lit(0)
    )
    try:
        publish_model(readings_df, fault_df, model_path, period, features=features)
    except NoExamplesError:
        scored_df = holdout_df.withColumn("proba", F.lit(None).cast("double"))
    else:
        scored_df = load_model(spark, model_path).score(holdout_df)
    return label_faults(scored_df, episodes(fault_df)).select(
        *READING_KEY,
        F.lit([*features, HAS_MISSING]).alias("features"),
        "is_fault",
        "proba",
    )
