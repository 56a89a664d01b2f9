"""Sensor names and the declared schemas of the fleet's tables."""

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql.types import IntegralType, NumericType

TURBINE_ID = "turbine_id"

# The model's measured inputs, in model order.
FEATURES = (
    "wec_ava_windspeed",
    "wec_max_windspeed",
    "wec_ava_rotation",
    "grid_power",
    "grid_voltage",
    "blade_angle",
    "bearing_temp",
    "stator_temp",
    "converter_temp",
    "ambient_temp",
)
HAS_MISSING = "has_missing"
MODEL_FEATURES = (*FEATURES, HAS_MISSING)

# The four numbers that describe how a turbine is being operated.
OPERATING_FEATURES = (
    "wec_ava_windspeed",
    "wec_ava_rotation",
    "grid_power",
    "blade_angle",
)

# The logger's own clock. A reading without it counts as missing.
CLOCK_SENSOR = "logger_time"
ERROR_SENSOR = "error_code"
TEXT_SENSORS = ("control_mode",)
SENSORS = (CLOCK_SENSOR, ERROR_SENSOR, *FEATURES, *TEXT_SENSORS)

# A catalog gives each sensor's type: whole numbers, other numbers or text.
Catalog = Mapping[str, str]
WHOLE, NUMBER, TEXT = "int64", "float64", "object"
FLEET_CATALOG: Catalog = {
    **dict.fromkeys((CLOCK_SENSOR, ERROR_SENSOR), WHOLE),
    **dict.fromkeys(FEATURES, NUMBER),
    **dict.fromkeys(TEXT_SENSORS, TEXT),
}

FEATURE_COLUMNS_DDL = ", ".join(f"{feature} double" for feature in FEATURES)

UPLOADS_SCHEMA = "file_id bigint, turbine_id bigint, csv_text string"
SCADA_LOG_SCHEMA = (
    "line_id bigint, turbine_id bigint, date_time string, logger_time bigint, error_code bigint, "
    f"{FEATURE_COLUMNS_DDL}, control_mode string"
)
STATUS_LOG_SCHEMA = (
    "line_id bigint, turbine_id bigint, date_time string, "
    "main_status int, sub_status int, status_text string"
)
FAULT_LOG_SCHEMA = "line_id bigint, turbine_id bigint, date_time string, fault string"
RECORDS_SCHEMA = "turbine_id bigint, sensor string, ts timestamp_ntz, num_value double, text_value string"
PREDICTIONS_SCHEMA = "turbine_id bigint, ts timestamp_ntz, proba double"
FOREST_NODES_SCHEMA = (
    "tree_no bigint, node_no bigint, feature string, threshold double, "
    "left_no bigint, right_no bigint, n_normal bigint, n_fault bigint"
)


def get_sensor_columns(readings: DataFrame) -> list[str]:
    """The sensor columns of wide readings, which need not be those listed above."""
    return [
        column
        for column in readings.columns
        if column not in ("line_id", TURBINE_ID, "ts")
    ]


def get_catalog(readings: DataFrame) -> Catalog:
    """The catalog of typed wide readings."""

    def kind(sensor: str) -> str:
        held = readings.schema[sensor].dataType
        if isinstance(held, IntegralType):
            return WHOLE
        return NUMBER if isinstance(held, NumericType) else TEXT

    return {sensor: kind(sensor) for sensor in get_sensor_columns(readings)}


def text_sensors(catalog: Catalog) -> list[str]:
    """The sensors of a catalog that hold text."""
    return [sensor for sensor, kind in catalog.items() if kind == TEXT]


def numeric_sensors(catalog: Catalog) -> list[str]:
    """The sensors of a catalog that hold numbers."""
    return [sensor for sensor, kind in catalog.items() if kind != TEXT]


def require_sensors(catalog: Catalog, needed: Iterable[str], purpose: str) -> None:
    """Fail, rather than give empty or all-null results, if a store lacks a sensor altogether."""
    if absent := [sensor for sensor in needed if sensor not in catalog]:
        raise ValueError(
            f"{purpose} needs sensors that the store lacks: {', '.join(absent)}"
        )
