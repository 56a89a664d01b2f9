"""The sensor store and the prediction table."""

import json
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rotorwatch import schema
from rotorwatch.functions.values import nan_to_null
from rotorwatch.operators.reshape import to_long, to_wide
from rotorwatch.operators.rows import keep_first, filter_by_values, sort_by_time
from rotorwatch.schema import (
    FLEET_CATALOG,
    TURBINE_ID,
    Catalog,
    get_catalog,
    get_sensor_columns,
    text_sensors,
)
from rotorwatch.settings import Period
from rotorwatch.sources.folders import Folder
from rotorwatch.sources.tables import (
    TableLayout,
    Table,
    TimeFilter,
    collect_distinct_days,
)

READING_KEY = [TURBINE_ID, "ts"]
STORE_LAYOUT = TableLayout(
    schema.RECORDS_SCHEMA, (TURBINE_ID, "sensor", "ts"), "ts", cluster_by=("sensor",)
)


class SensorStore(Table):
    """Long-format table of all turbines' sensor time series. The first write for a key wins.

    Files are sorted by sensor within each day, which enables data skipping on sensor filters.
    The store maintains a catalog of sensor names and types for downstream jobs.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(spark, path, STORE_LAYOUT)

    def read_loads(self, during: TimeFilter | None = None) -> DataFrame:
        """Read the records, converting NaN values from earlier feeds to null."""
        return (
            super().read_loads(during).withColumn("num_value", nan_to_null("num_value"))
        )

    def catalog(self) -> Catalog:
        """Return the sensor catalog, or `FLEET_CATALOG` if there is none (e.g. plain Parquet)."""
        saved_catalog = self.kept_catalog()
        return FLEET_CATALOG if saved_catalog is None else saved_catalog

    def kept_catalog(self) -> Catalog | None:
        """Read the catalog saved with the store, if any."""
        version = self.folder.newest_version()
        latest_file = version and version.last_name("_catalog-*.json")
        return json.loads((version / latest_file).read_bytes()) if latest_file else None

    def read_wide(
        self, sensors: Sequence[str] = (), keep_all_keys: bool = False
    ) -> DataFrame:
        """Pivot the given sensors (default: all) to wide format, using the catalog's types."""
        catalog = self.catalog()
        selected = list(sensors or catalog)
        text_cols = text_sensors(catalog)
        return to_wide(
            self.read(), READING_KEY, selected, text_cols, keep_all_keys=keep_all_keys
        )

    def read_sensors(
        self, sensors: Sequence[str], during: TimeFilter | None = None
    ) -> DataFrame:
        """Read the records for the given sensors."""
        return filter_by_values(self.read(during), "sensor", sensors)

    def read_series(self, sensor: str) -> DataFrame:
        """Read one sensor's records, sorted by timestamp within each turbine."""
        return sort_by_time(self.read_sensors([sensor]), [TURBINE_ID])

    def add_readings(self, readings: DataFrame) -> int:
        """Unpivot wide-format readings, append the new records and return the load ID.

        Deduplicates on turbine and timestamp, keeping the lowest `line_id`. Deduplication and the
        join with existing records run before the unpivot, while each reading is still one row.
        """
        load = self.next_load()
        deduped_df = _deduplicate_readings(readings)
        sensors = get_sensor_columns(readings)
        self._extend_catalog(get_catalog(readings))
        if load == 0:
            self.append(to_long(deduped_df, sensors), load, Period())
            return load

        # Aggregating a boolean per sensor is much faster than collecting a list of names.
        agg_exprs = [
            F.when(F.bool_or(F.col("sensor") == sensor), sensor) for sensor in sensors
        ]
        days = collect_distinct_days(readings)
        existing_df = self.read_sensors(sensors, days)
        existing_keys = existing_df.groupBy("ts", TURBINE_ID).agg(
            F.array(agg_exprs).alias("stored_sensors")
        )
        records = to_long(
            deduped_df.join(existing_keys, ["ts", TURBINE_ID], "left"), sensors
        )
        is_stored = F.array_contains("stored_sensors", F.col("sensor")).eqNullSafe(True)
        self.append(records.where(~is_stored), load, days)
        return load

    def replace_readings(self, readings: DataFrame) -> None:
        """Overwrite the store with the given wide-format readings."""
        self.replace(
            to_long(_deduplicate_readings(readings), get_sensor_columns(readings)),
            get_catalog(readings),
        )

    def replace(self, df: DataFrame, catalog: Catalog | None = None) -> None:
        """Atomically overwrite the store with the records in `df` and an optional `catalog`."""
        self.replace_loads(
            {0: df}, None if catalog is None else dict([_catalog_file(catalog)])
        )

    def compact(self) -> None:
        """Compact all loads into one, preserving the catalog."""
        self.replace(self.read(), self.kept_catalog())

    def _extend_catalog(self, incoming: Catalog) -> None:
        """Add new sensors to the catalog. Existing sensors keep their original type."""
        existing = self.catalog() if self.next_load() else self.kept_catalog() or {}
        if not incoming.keys() <= existing.keys():
            name, content = _catalog_file({**existing, **incoming, **existing})
            with self.folder.newest_version().adding(name) as staging:
                Folder(self.spark, staging).write_bytes(content)


def _catalog_file(catalog: Catalog) -> tuple[str, bytes]:
    """Return a size-based file name and the JSON. Catalogs only grow, so the latest sorts last."""
    return f"_catalog-{len(catalog):06}.json", json.dumps(catalog, indent=1).encode()


def _deduplicate_readings(readings: DataFrame) -> DataFrame:
    return keep_first(readings, READING_KEY, ["line_id"]).drop("line_id")


class PredictionTable(Table):
    """Fault probabilities by turbine and reading time. Predictions are immutable, even if null."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(
            spark,
            path,
            TableLayout(schema.PREDICTIONS_SCHEMA, (TURBINE_ID, "ts"), "ts"),
        )
