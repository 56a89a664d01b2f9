"""Keyed, append-only Parquet tables.

A table is a standard partitioned Parquet dataset, `<path>/<version>/load=<n>/month=<date>/`. Each
write is committed atomically as a numbered *load*. Readers therefore never see partial writes, an
interrupted job leaves the table unchanged, and every row can be traced to its load. A table
supports one writer at a time and any number of readers.

Streaming adds a load every few minutes. To avoid scanning all of them when reading a single day,
each load creates an empty marker, `<version>/_days/<date>/<n>`, for every day it covers.
"""

from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass
from datetime import date
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rotorwatch.operators.rows import keep_first, filter_to_period
from rotorwatch.session import create_small_dataframe
from rotorwatch.settings import Period
from rotorwatch.sources.folders import Folder, resolve_path, replacing

LOAD_ID = "load"

# Narrow rows compress so well that a row group of the default size would span many days.
_ROWS_PER_ROW_GROUP = 500_000
# Spark sizes input partitions by bytes, with at most 32 files each. Capping rows per file thus
# bounds each task's row count and aggregation memory, regardless of the compression ratio.
ROWS_PER_FILE = 500_000

# A load covering more days than this, such as a backfill, gets a single wildcard marker.
_MAX_MARKED_DAYS = 31
_ANY_DAY = "any"

# Restricts a read to a time range or a set of dates.
TimeFilter = Period | Collection[date]


@dataclass(frozen=True)
class TableLayout:
    """A table's schema and key. Rows are clustered by the date of `time`, then by `cluster_by`."""

    schema: str
    key: tuple[str, ...]
    time: str | None = None
    cluster_by: tuple[str, ...] = ()


def collect_distinct_days(df: DataFrame, time: str = "ts") -> list[date]:
    """Collect the sorted distinct dates in `df`. The result is small regardless of row count."""
    return sorted(day for (day,) in df.select(F.to_date(time)).distinct().collect())


def publish(report: DataFrame, path: str) -> DataFrame:
    """Write `report` as plain Parquet to a new version of `path` and read it back."""
    spark = report.sparkSession
    with replacing(spark, path) as staging:
        report.write.parquet(staging)
    return spark.read.schema(report.schema).parquet(resolve_path(spark, path))


class Table:
    """A versioned table at `path`. Plain Parquet with the same schema is supported read-only."""

    def __init__(self, spark: SparkSession, path: str, layout: TableLayout) -> None:
        self.spark = spark
        self.folder = Folder(spark, path)
        self.layout = layout
        self.columns = StructType.fromDDL(layout.schema).names
        self._known_loads: dict[str, int] = {}

    def create(self) -> Self:
        """Create an empty table if it does not exist."""
        if self.folder.newest_version() is None:
            (self.folder / self.folder.next_version_name()).make()
        return self

    def read(self, during: TimeFilter | None = None) -> DataFrame:
        """Read the table. When filtered by `during`, only matching loads are listed and scanned."""
        return self.read_loads(during).drop(LOAD_ID)

    def read_loads(self, during: TimeFilter | None = None) -> DataFrame:
        """Like `read`, but include each row's load ID in the `load` column."""
        location = resolve_path(self.spark, self.folder.path, "table")
        if location == self.folder.path:
            unversioned_df = self.spark.read.schema(self.layout.schema).parquet(
                location
            )
            df = self._with_calendar(
                unversioned_df.withColumn(LOAD_ID, F.lit(0).cast("bigint"))
            )
        elif during is None:
            df = self._scan(location, [location])
        else:
            # A filter on month would also prune partitions, but only after listing every file.
            version = Folder(self.spark, location)
            loads = _find_marked_loads(version, during)
            partitions = version.paths(
                *(f"{_load_partition_name(load)}/month=*" for load in loads)
            )
            df = self._scan(
                location, [path for path in partitions if _overlaps_month(during, path)]
            )
        if during is not None:
            df = df.where(_day_filter(during))
        if isinstance(during, Period):
            df = filter_to_period(df, during, self.layout.time)
        return df.select(*self.columns, LOAD_ID)

    def read_load(self, *loads: int) -> DataFrame:
        """Read the rows of the given loads, ignoring loads that do not exist."""
        version = self.folder.newest_version()
        return self._scan(
            version.path, version.paths(*map(_load_partition_name, loads))
        ).select(self.columns)

    def load_folder(self, load: int) -> Folder:
        """Return a load's partition directory. Hidden entries in it are not table data."""
        return self.folder.newest_version() / _load_partition_name(load)

    def next_load(self) -> int:
        """Return the next load ID. Only the first call lists the existing loads."""
        version = self.create().folder.newest_version()
        load = self._known_loads.get(version.path)
        if load is None:
            load = int(
                (version.last_name(f"{LOAD_ID}=*") or "0").removeprefix(f"{LOAD_ID}=")
            )
        while (version / _load_partition_name(load)).exists():
            load += 1
        self._known_loads = {version.path: load}
        return load

    def append(
        self, df: DataFrame, load: int, during: TimeFilter | None = None
    ) -> None:
        """Append `df` under the given load ID. Fail if another writer has already used that ID.

        If provided, `during` must cover all timestamps in `df`.
        """
        version = self.folder.newest_version()
        with version.adding(_load_partition_name(load)) as staging:
            self._write(df, staging)
            if self.layout.time:
                if during is None:
                    during = collect_distinct_days(
                        self.spark.read.schema("day date").parquet(staging), "day"
                    )
                _write_day_markers(version, load, during)

    def absent(self, df: DataFrame, during: TimeFilter | None = None) -> DataFrame:
        """Return rows of `df` whose key is not in the table. If set, `during` must cover `df`."""
        if during is None and self.layout.time:
            during = collect_distinct_days(df, self.layout.time)
        # Force a sort-merge join: keys compress so well that Spark would broadcast millions.
        return df.join(
            self.read(during).hint("merge"), list(self.layout.key), "left_anti"
        )

    def insert_if_absent(
        self, df: DataFrame, order: Sequence[str] = (), during: TimeFilter | None = None
    ) -> int:
        """Insert rows with new keys and return the load ID. Existing rows are never updated.

        If `df` may have duplicate keys, pass sort columns as `order` to keep the first row per key.
        """
        load = self.next_load()
        if order:
            df = keep_first(df, self.layout.key, order)
        self.append(self.absent(df, during) if load else df, load, during)
        return load

    def replace(self, df: DataFrame) -> None:
        """Atomically overwrite the table with `df`."""
        self.replace_loads({0: df})

    def replace_loads(
        self,
        loads: Mapping[int, DataFrame],
        metadata_files: Mapping[str, bytes] | None = None,
    ) -> None:
        """Atomically overwrite the table with the given loads and hidden metadata files."""
        with replacing(self.spark, self.folder.path) as staging:
            version = Folder(self.spark, staging)
            for load, df in loads.items():
                self._write(df, f"{staging}/{_load_partition_name(load)}")
                _write_day_markers(version, load, Period())
            for name, content in (metadata_files or {}).items():
                (version / name).write_bytes(content)

    def compact(self) -> None:
        """Compact all loads into one, so that small files do not slow down reads."""
        self.replace(self.read())

    def _scan(self, version: str, paths: Sequence[str]) -> DataFrame:
        date_columns_ddl = ", day date, month date" if self.layout.time else ""
        schema = f"{self.layout.schema}, {LOAD_ID} bigint{date_columns_ddl}"
        if not paths:
            return create_small_dataframe(self.spark, [], schema)
        return (
            self.spark.read.schema(schema).option("basePath", version).parquet(*paths)
        )

    def _with_calendar(self, df: DataFrame) -> DataFrame:
        if self.layout.time is None:
            return df
        day = F.to_date(self.layout.time)
        return df.withColumns({"day": day, "month": F.trunc(day, "month")})

    def _write(self, df: DataFrame, path: str) -> None:
        df = self._with_calendar(df.select(self.columns))
        if self.layout.time is None:
            df.write.parquet(path)
            return
        # Rebalancing coalesces low-volume days into one file and splits skewed days across several.
        cluster_cols = ["day", *self.layout.cluster_by]
        clustered = df.hint("rebalance", *cluster_cols).sortWithinPartitions(
            "month", *cluster_cols
        )
        writer = clustered.write.option(
            "parquet.block.row.count.limit", _ROWS_PER_ROW_GROUP
        )
        writer.option("maxRecordsPerFile", ROWS_PER_FILE).partitionBy("month").parquet(
            path
        )


def _load_partition_name(load: int) -> str:
    return f"{LOAD_ID}={load:09}"


def _write_day_markers(version: Folder, load: int, during: TimeFilter) -> None:
    """Write day markers before the load commits. Markers orphaned by failed writes are harmless."""
    use_wildcard = isinstance(during, Period) or len(during) > _MAX_MARKED_DAYS
    for day in [_ANY_DAY] if use_wildcard else during:
        (version / f"_days/{day}/{load}").make()


def _find_marked_loads(version: Folder, during: TimeFilter) -> list[int]:
    markers = version / "_days"
    if isinstance(during, Period):
        start_date = str(during.start.date())
        end_date = str(during.end.date())
        days = [day for day in markers.names("*") if start_date <= day <= end_date]
    else:
        days = set(map(str, during))
        if len(days) > _MAX_MARKED_DAYS:
            days.intersection_update(markers.names("*"))
    return sorted(
        set(map(int, markers.names(*(f"{day}/*" for day in (_ANY_DAY, *days)))))
    )


def _overlaps_month(during: TimeFilter, partition_path: str) -> bool:
    month = date.fromisoformat(partition_path.rpartition("=")[2])
    if isinstance(during, Period):
        return during.start.date().replace(day=1) <= month <= during.end.date()
    return any(day.replace(day=1) == month for day in during)


def _day_filter(during: TimeFilter) -> Column:
    """Build a date predicate, since Spark does not push `timestamp_ntz` filters down to Parquet."""
    if isinstance(during, Period):
        return F.expr(
            f"day BETWEEN DATE '{during.start.date()}' AND DATE '{during.end.date()}'"
        )
    date_literals = ", ".join(f"DATE '{day}'" for day in sorted(during))
    return F.expr(f"day IN ({date_literals})") if date_literals else F.lit(False)
