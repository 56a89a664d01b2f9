"""Conversion between wide readings (one column per sensor) and long records (one row each)."""

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from rotorwatch.functions.values import nan_to_null
from rotorwatch.schema import TEXT_SENSORS

_NAME_TRANSLATION_TABLE = str.maketrans(" ", "_", ".:")


def normalize_columns(df: DataFrame) -> DataFrame:
    """Normalize raw column headers to sensor names, raising `ValueError` if two collide."""
    raw_names: dict[str, str] = {}
    for raw_name in df.columns:
        sensor = raw_name.translate(_NAME_TRANSLATION_TABLE).lower()
        if sensor in raw_names:
            raise ValueError(
                f"{raw_names[sensor]!r} and {raw_name!r} both name {sensor!r}"
            )
        raw_names[sensor] = raw_name
    return df.toDF(*raw_names)


def to_long(wide_df: DataFrame, sensors: Sequence[str]) -> DataFrame:
    """Unpivot each row into one record per sensor, keeping nulls and repeating the other columns.

    Numeric sensors populate `num_value`; all others populate `text_value`.
    """

    def build_value_struct(sensor: str) -> Column:
        is_numeric = isinstance(wide_df.schema[sensor].dataType, NumericType)
        number, text = (
            (F.col(sensor), F.lit(None)) if is_numeric else (F.lit(None), F.col(sensor))
        )
        return F.struct(
            number.cast("double").alias("number"), text.cast("string").alias("text")
        )

    id_cols = [column for column in wide_df.columns if column not in sensors]
    value_structs = [build_value_struct(sensor).alias(sensor) for sensor in sensors]
    return wide_df.unpivot(id_cols, value_structs, "sensor", "cell").select(
        *id_cols,
        "sensor",
        nan_to_null("cell.number").alias("num_value"),
        F.col("cell.text").alias("text_value"),
    )


def to_wide(
    long_df: DataFrame,
    keys: Sequence[str],
    sensors: Sequence[str],
    text_sensors: Collection[str] = TEXT_SENSORS,
    extra: Sequence[Column] = (),
    keep_all_keys: bool = False,
) -> DataFrame:
    """Pivot records into one row per key that has a record for any of `sensors`.

    A single aggregation replaces an outer join of all the series. Every sensor gets a column, even
    if it has no records. `extra` adds further aggregates over each key's records. With
    `keep_all_keys`, keys that only have records for other sensors are included too.
    """
    sensor = F.col("sensor")

    def pivot_sensors(
        df: DataFrame, names: Sequence[str], value: Column, *extra_aggs: Column
    ) -> DataFrame:
        sensor_aggs = [
            F.max(F.when(sensor == name, value)).alias(name) for name in names
        ]
        if not sensor_aggs and not extra_aggs:
            return df.select(*keys).distinct()
        return df.groupBy(*keys).agg(*sensor_aggs, *extra_aggs)

    text_cols = [name for name in sensors if name in text_sensors]
    numeric_cols = [name for name in sensors if name not in text_sensors]
    selected_df = long_df if keep_all_keys else long_df.where(sensor.isin(*sensors))
    if not numeric_cols:
        return pivot_sensors(selected_df, text_cols, F.col("text_value"), *extra)

    wide_df = pivot_sensors(selected_df, numeric_cols, nan_to_null("num_value"), *extra)
    extra_cols = wide_df.columns[len(keys) + len(numeric_cols) :]
    if text_cols:
        # String aggregates force a sort, so pivot them separately to keep the rest hash-aggregated.
        text_df = pivot_sensors(
            long_df.where(sensor.isin(text_cols)), text_cols, F.col("text_value")
        )
        wide_df = wide_df.join(text_df, list(keys), "left")
    return wide_df.select(*keys, *sensors, *extra_cols)
