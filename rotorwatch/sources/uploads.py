"""Parsers for uploaded telemetry exports: CSV files whose headers differ from file to file.

Spark's CSV reader applies one header to all files, so these are parsed with string functions
instead. The exports use no quoting, and whitespace is not trimmed.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rotorwatch import schema
from rotorwatch.functions.values import normalize_sensor_name, flag
from rotorwatch.operators.rows import keep_first
from rotorwatch.schema import NUMBER, TEXT, TURBINE_ID, WHOLE, Catalog, text_sensors
from rotorwatch.session import get_parallelism
from rotorwatch.sources.folders import resolve_path
from rotorwatch.sources.logs import SCADA_TIME_FORMAT, with_parsed_time

TIME_HEADER = "DateTime"
NULL_VALUES = ("", "NaN")

# The database column type for each inferred type.
STORAGE_TYPES = {WHOLE: "INTEGER", NUMBER: "NUMERIC", TEXT: "TEXT"}

# Cap the catalog size: it is held in driver memory, and wide tables have one column per sensor.
MAX_SENSORS = 100_000

_INTEGER_PATTERN = r"\A-?[0-9]{1,18}\z"
_NUMBER_PATTERN = r"\A-?[0-9]+(?:\.[0-9]+)?\z"


def read_uploads(spark: SparkSession, path: str) -> DataFrame:
    """Read the uploads table, which stores one entire file per row."""
    return spark.read.schema(schema.UPLOADS_SCHEMA).parquet(
        resolve_path(spark, path, "table of uploads")
    )


def parse_files(uploads: DataFrame) -> DataFrame:
    """Parse each file into header fields (`raw_names`), normalized `sensors` and `body` lines.

    Invalid files get a rejection `reason`: `no_header`, `bad_header` or `clashing_names`.
    """
    lines = F.array_remove(F.split(F.coalesce("csv_text", F.lit("")), r"\r?\n"), "")
    reject_reason = (
        F.when(F.isnull("header"), "no_header")
        .when(F.get("raw_names", 0) != TIME_HEADER, "bad_header")
        .when(F.size(F.array_distinct("sensors")) < F.size("sensors"), "clashing_names")
    )
    return (
        # The explode makes Spark evaluate the split once, however many columns and filters use it.
        uploads.select("file_id", TURBINE_ID, F.explode(F.array(lines)).alias("lines"))
        .withColumn("header", F.get("lines", 0))
        .withColumn("body", F.slice("lines", 2, F.size("lines")))
        .withColumn("raw_names", F.split("header", ","))
        .withColumn("sensors", F.split(normalize_sensor_name("header"), ","))
        .withColumn("reason", reject_reason)
        .drop("lines")
    )


def parse_lines(files: DataFrame) -> DataFrame:
    """Explode files into lines with their `cells` and `ts`, numbered from 1 after the header.

    Invalid lines get a rejection `reason`: `field_count` or `bad_time`. A rejected file yields only
    its header, as line 0 with the file's reason. Lines are repartitioned before parsing to avoid
    skew from very large files.
    """
    is_accepted = F.isnull("reason")
    raw_lines = F.when(is_accepted, F.col("body")).otherwise(F.array("header"))
    file_columns = ["file_id", TURBINE_ID, "sensors", "reason"]
    lines = (
        files.select(*file_columns, F.posexplode(raw_lines).alias("line_no", "line"))
        .repartition(get_parallelism(files.sparkSession), "file_id", "line_no")
        .select(
            *file_columns,
            (F.col("line_no") + flag(is_accepted)).alias("line_no"),
            F.split("line", ",").alias("cells"),
        )
    )
    reject_reason = (
        F.when(~is_accepted, F.col("reason"))
        .when(F.size("cells") != F.size("sensors"), "field_count")
        .when(F.isnull("ts"), "bad_time")
    )
    return with_parsed_time(lines, F.get("cells", 0), SCADA_TIME_FORMAT).withColumn(
        "reason", reject_reason
    )


def rejects(lines: DataFrame) -> DataFrame:
    """Return the rejected files and lines with their raw text and rejection reason."""
    raw_line = F.array_join("cells", ",").alias("line")
    return lines.where(F.isnotnull("reason")).select(
        "file_id", TURBINE_ID, "line_no", raw_line, "reason"
    )


def find_name_collisions(files: DataFrame) -> DataFrame:
    """Return the `raw_names` in each file that normalize to the same sensor name."""
    return (
        _header_fields(files.where(F.col("reason") == "clashing_names"))
        .groupBy("file_id", TURBINE_ID, "sensor")
        .agg(F.sort_array(F.collect_list("raw_name")).alias("raw_names"))
        .where(F.size("raw_names") > 1)
    )


def infer_sensor_types(lines: DataFrame) -> DataFrame:
    """Infer the narrowest `dtype` that fits all values of each `sensor` on accepted lines."""
    cell = F.col("cell")
    dtype = (
        F.when(F.every(cell.rlike(_INTEGER_PATTERN)), WHOLE)
        .when(F.every(cell.isin(*NULL_VALUES) | cell.rlike(_NUMBER_PATTERN)), NUMBER)
        .otherwise(TEXT)
    )
    return _explode_cells(lines).groupBy("sensor").agg(dtype.alias("dtype"))


def sensor_catalog(files: DataFrame) -> DataFrame:
    """Return each `raw_name` with its `sensor`, inferred and storage types, and file count."""
    storage_types = F.create_map(
        *(F.lit(name) for pair in STORAGE_TYPES.items() for name in pair)
    )
    return (
        _header_fields(files.where(F.isnull("reason")))
        .groupBy("raw_name", "sensor")
        .agg(F.count("*").alias("files"))
        .join(infer_sensor_types(parse_lines(files)), "sensor", "left")
        .fillna(NUMBER, "dtype")
        .withColumn("storage_type", storage_types[F.col("dtype")])
        .select("raw_name", "sensor", "dtype", "storage_type", "files")
    )


def infer_catalog(files: DataFrame, lines: DataFrame) -> Catalog:
    """Map each sensor in an accepted header to its inferred type, in code-point order by name."""
    sensor_names = F.slice("sensors", 2, F.size("sensors"))
    sensors = (
        files.where(F.isnull("reason"))
        .select(F.explode(sensor_names).alias("sensor"))
        .distinct()
    )
    sensor_types = sensors.join(infer_sensor_types(lines), "sensor", "left").fillna(
        NUMBER, "dtype"
    )
    catalog = dict(sensor_types.orderBy("sensor").limit(MAX_SENSORS + 1).collect())
    if len(catalog) > MAX_SENSORS:
        raise ValueError(f"the uploads name more than {MAX_SENSORS} sensors")
    return catalog


def records(lines: DataFrame, catalog: Catalog) -> DataFrame:
    """Convert accepted lines to typed records, keeping the first per key by file and line."""
    value = F.when(~F.col("cell").isin(*NULL_VALUES), F.col("cell"))
    cells = _explode_cells(lines).where(F.col("field_no") > 0).drop("field_no")
    deduplicated = keep_first(
        cells, ["sensor", TURBINE_ID, "ts"], ["file_id", "line_no"]
    )
    is_text = F.col("sensor").isin(text_sensors(catalog))
    return deduplicated.select(
        TURBINE_ID,
        "sensor",
        "ts",
        F.when(~is_text, value.try_cast("double")).alias("num_value"),
        F.when(is_text, value).alias("text_value"),
    )


def _header_fields(files: DataFrame) -> DataFrame:
    fields = F.inline(F.arrays_zip("raw_names", "sensors")).alias("raw_name", "sensor")
    return files.select("file_id", TURBINE_ID, fields)


def _explode_cells(lines: DataFrame) -> DataFrame:
    id_columns = ["file_id", "line_no", TURBINE_ID, "ts"]
    return (
        lines.where(F.isnull("reason"))
        .select(*id_columns, "sensors", F.posexplode("cells").alias("field_no", "cell"))
        .select(
            *id_columns,
            "field_no",
            F.get("sensors", F.col("field_no")).alias("sensor"),
            "cell",
        )
    )
