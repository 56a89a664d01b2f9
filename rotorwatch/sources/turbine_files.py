"""Readers for turbine-generated CSV files with raw headers, arbitrary sensors and no line ids."""

import csv
from collections import defaultdict
from collections.abc import Sequence
from functools import partial, reduce
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from rotorwatch.operators.reshape import normalize_columns
from rotorwatch.schema import CLOCK_SENSOR, ERROR_SENSOR, TURBINE_ID
from rotorwatch.session import materialize, get_parallelism, create_small_dataframe
from rotorwatch.sources.folders import Folder, resolve_path
from rotorwatch.sources.logs import FAULT_LOG, MALFORMED, SCADA_LOG, STATUS_LOG, Log
from rotorwatch.sources.text_files import CSV_OPTIONS

FILE_NAMES = {
    SCADA_LOG: "scada_data.csv",
    STATUS_LOG: "status_data.csv",
    FAULT_LOG: "fault_data.csv",
}

# Per log: mappings from normalized headers to column names, and the required columns.
_COLUMN_RENAMES = {
    SCADA_LOG: {"datetime": "date_time", "time": CLOCK_SENSOR, "error": ERROR_SENSOR},
    STATUS_LOG: {"time": "date_time"},
    FAULT_LOG: {"datetime": "date_time"},
}
_REQUIRED_COLUMNS = {
    SCADA_LOG: {"date_time": "DateTime", CLOCK_SENSOR: "Time"},
    STATUS_LOG: {"date_time": "Time"},
    FAULT_LOG: {"date_time": "DateTime", "fault": "Fault"},
}

# Every string that can be cast to a type matches its pattern. Other strings skip the cast, because
# a failed cast throws an exception, which is far more expensive than a regex match.
_CAST_PRECHECK_PATTERNS = {
    "bigint": r"\A[^\w.]*+\d++[^\w.]*+\z",
    "double": r"(?i)\A\W*+(?:[\d.]++(?:e[+-]?\d++)?[df]?\W*+\z|inf|nan|0x)",
}


def read_turbine_file(
    spark: SparkSession, path: str, log: Log, turbine_id: int = 1
) -> DataFrame:
    """Read one turbine's CSV file as raw lines of `log`."""
    return _read_files(
        spark, [resolve_path(spark, path, "turbine file")], log, F.lit(turbine_id)
    )


def read_turbine_folders(spark: SparkSession, path: str, log: Log) -> DataFrame:
    """Read the CSV file for `log` from each subfolder of `path` named after a turbine id."""
    root = Folder(spark, resolve_path(spark, path, "folder of turbines"))
    file_name = FILE_NAMES[log]
    paths = [f"{folder}/{file_name}" for folder in root.paths("[0-9]*", "-[0-9]*")]
    if missing_paths := set(paths) - set(root.paths(f"*/{file_name}")):
        raise FileNotFoundError(
            f"a turbine's file does not exist: {min(missing_paths)}"
        )
    if not paths:
        return create_small_dataframe(spark, [], f"{log.schema}, {MALFORMED} string")
    return _read_files(
        spark, paths, log, F.element_at(F.split("_metadata.file_path", "/"), -2)
    )


def _read_files(
    spark: SparkSession, paths: Sequence[str], log: Log, turbine_id: Column
) -> DataFrame:
    """Read CSV files and assign `line_id` in file order. Telemetry gets the union of all sensors.

    Quoted fields may contain line breaks, so each file is read by a single task. The result is
    materialized so that the files are read only once and line ids stay stable. It is also
    repartitioned evenly, so that one large file does not skew every downstream stage.
    """
    dfs = [
        _read_files_with_header(spark, group_paths, header, log, turbine_id)
        for header, group_paths in _group_files_by_header(spark, paths).items()
    ]
    if log is not SCADA_LOG:
        columns = StructType.fromDDL(log.schema).names[2:]
        dfs.append(
            create_small_dataframe(
                spark, [], ", ".join(f"{name} string" for name in columns)
            )
        )
    lines = reduce(partial(DataFrame.unionByName, allowMissingColumns=True), dfs)
    lines = lines.select(F.monotonically_increasing_id().alias("line_id"), "*")
    lines = materialize(lines.repartition(get_parallelism(spark), "line_id"))
    if log is SCADA_LOG:
        return _with_inferred_types(lines)
    log_schema = StructType.fromDDL(log.schema)
    typed_columns = [F.col(field.name).try_cast(field.dataType) for field in log_schema]
    return lines.select(*typed_columns, MALFORMED)


def _group_files_by_header(
    spark: SparkSession, paths: Sequence[str]
) -> dict[str, list[str]]:
    """Group file paths by header, since Spark's CSV reader applies one header to all files."""
    file_headers = (
        spark.read.text(list(paths))
        .where(F.col("_metadata.file_block_start") == 0)
        .select(
            "_metadata.file_path",
            "value",
            F.monotonically_increasing_id().alias("position"),
        )
        .groupBy("file_path")
        .agg(F.min_by("value", "position"))
        .collect()
    )
    if len(file_headers) != len(paths):
        raise ValueError(
            f"each turbine file, such as {paths[0]}, must be one file with a header"
        )
    paths_by_header = defaultdict(list)
    for uri, header in sorted(file_headers):
        paths_by_header[header].append(unquote(uri))
    return paths_by_header


def _read_files_with_header(
    spark: SparkSession, paths: list[str], header: str, log: Log, turbine_id: Column
) -> DataFrame:
    raw_names = [*next(csv.reader([header])), MALFORMED]
    raw_lines = (
        spark.read.schema(
            StructType([StructField(name, StringType()) for name in raw_names])
        )
        .options(**CSV_OPTIONS, multiLine=True)
        .csv(paths, columnNameOfCorruptRecord=MALFORMED)
        .select(turbine_id.cast("bigint").alias(TURBINE_ID), "*")
    )
    lines = normalize_columns(raw_lines).withColumnsRenamed(_COLUMN_RENAMES[log])
    for column, raw_name in _REQUIRED_COLUMNS[log].items():
        if column not in lines.columns:
            raise ValueError(f"{paths[0]} has no {raw_name} column")
    return lines


def _with_inferred_types(lines: DataFrame) -> DataFrame:
    """Cast each sensor column to the narrowest type that fits its values on all valid lines."""
    sensors = lines.drop("line_id", TURBINE_ID, "date_time", MALFORMED).columns

    def is_castable(sensor: str, dtype: str) -> Column:
        return F.count(sensor) == F.count(_try_cast_number(sensor, dtype))

    def infer_type(sensor: str) -> Column:
        is_integer = is_castable(sensor, "bigint") & (F.count(sensor) > 0)
        return (
            F.when(is_integer, "bigint")
            .when(is_castable(sensor, "double"), "double")
            .otherwise("string")
        )

    dtypes = SCADA_LOG.valid(lines).agg(*map(infer_type, sensors)).first()
    typed_columns = {
        name: F.col(name).try_cast(dtype) for name, dtype in zip(sensors, dtypes)
    }
    return lines.withColumns(typed_columns)


def _try_cast_number(sensor: str, dtype: str) -> Column:
    return F.when(
        F.col(sensor).rlike(_CAST_PRECHECK_PATTERNS[dtype]),
        F.col(sensor).try_cast(dtype),
    )
