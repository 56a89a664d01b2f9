"""Read, validate and parse the raw SCADA, status and fault logs."""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rotorwatch import schema
from rotorwatch.functions import ColumnOrName
from rotorwatch.functions.times import parse_time
from rotorwatch.functions.values import nan_to_null
from rotorwatch.schema import TURBINE_ID
from rotorwatch.session import meanwhile
from rotorwatch.sources.folders import resolve_path
from rotorwatch.sources.tables import TableLayout, Table

# Source timestamp formats. Telemetry is month-first, while the status log is day-first.
SCADA_TIME_FORMAT = "M/d/yyyy H:mm"
STATUS_TIME_FORMAT = "d/M/yyyy H:mm:ss"
FAULT_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"

# Corrupt record column: the raw text of a line that the reader cannot parse, otherwise null.
MALFORMED = "malformed_line"

_QUARANTINE_LAYOUT = TableLayout(
    "log_name string, line_id bigint, turbine_id bigint, date_time string, reason string, "
    f"{MALFORMED} string",
    ("log_name", "line_id", MALFORMED),
)
_MAX_LINE_PREFIX = "_highest_line_"
# Sentinel for malformed lines without an ID. It sorts before all other IDs.
_NULL_LINE_ID = -(2**63)


@dataclass(frozen=True)
class Log:
    """A log source. Valid lines have a parseable timestamp and, if configured, a `code` value."""

    name: str
    schema: str
    time_pattern: str
    code: str | None = None

    def read_lines(self, spark: SparkSession, path: str) -> DataFrame:
        """Read the raw lines from Parquet."""
        return spark.read.schema(self.schema).parquet(
            resolve_path(spark, path, self.name)
        )

    def read(self, spark: SparkSession, path: str) -> DataFrame:
        """Read and parse the valid lines from Parquet."""
        return self.valid(self.read_lines(spark, path))

    def valid(self, lines: DataFrame) -> DataFrame:
        """Return the valid lines, replacing `date_time` with the parsed `ts` and NaN with null."""
        clean_cols = {
            name: nan_to_null(name) for name, dtype in lines.dtypes if dtype == "double"
        }
        columns = ["ts" if name == "date_time" else name for name in lines.columns]
        valid_df = self._checked(lines).where(F.isnull("reason"))
        return valid_df.withColumns(clean_cols).select(columns).drop(MALFORMED)

    def rejects(self, lines: DataFrame) -> DataFrame:
        """Return distinct rejects with a reason: `malformed`, `no_time`, `bad_time` or `no_code`."""
        columns = [
            "line_id",
            TURBINE_ID,
            "date_time",
            "reason",
            *{MALFORMED} & set(lines.columns),
        ]
        invalid_df = self._checked(lines).where(F.isnotnull("reason"))
        return invalid_df.select(
            F.lit(self.name).alias("log_name"), *columns
        ).distinct()

    def _checked(self, lines: DataFrame) -> DataFrame:
        reason = F.when(_is_blank("date_time"), "no_time").when(
            F.isnull("ts"), "bad_time"
        )
        if self.code:
            reason = reason.when(_is_blank(self.code), "no_code")
        if MALFORMED in lines.columns:
            reason = F.when(F.isnotnull(MALFORMED), "malformed").otherwise(reason)
        return with_parsed_time(lines, "date_time", self.time_pattern).withColumn(
            "reason", reason
        )


SCADA_LOG = Log("scada_raw", schema.SCADA_LOG_SCHEMA, SCADA_TIME_FORMAT)
STATUS_LOG = Log("status_log", schema.STATUS_LOG_SCHEMA, STATUS_TIME_FORMAT)
FAULT_LOG = Log("fault_log", schema.FAULT_LOG_SCHEMA, FAULT_TIME_FORMAT, code="fault")


def with_parsed_time(
    lines: DataFrame, time_col: ColumnOrName, pattern: str
) -> DataFrame:
    """Add a `ts` column, parsing `time_col` exactly once per line.

    Spark inlines a regular column's expression into every filter on it, but does not inline
    generators. Exploding a single-element array therefore halves the cost of reading a log.
    """
    return lines.withColumn("ts", F.explode(F.array(parse_time(time_col, pattern))))


def _is_blank(column: str) -> Column:
    return F.isnull(column) | (F.col(column) == "")


def _line_id_or_sentinel() -> Column:
    return F.coalesce("line_id", F.lit(_NULL_LINE_ID))


class Quarantine(Table):
    """Table of rejected lines from all logs, deduplicated across deliveries."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(spark, path, _QUARANTINE_LAYOUT)

    def add(self, rejects: DataFrame) -> None:
        """Append the `rejects` of a log that are not already quarantined.

        Rejects have no timestamp to partition by. Line IDs are increasing, so each load records a
        high-water mark, and batches above it are appended without scanning earlier loads.
        """
        if MALFORMED not in rejects.columns:
            rejects = rejects.withColumn(MALFORMED, F.lit(None).cast("string"))
        load = self.next_load()
        min_id, max_id = rejects.agg(
            F.min(_line_id_or_sentinel()), F.max(_line_id_or_sentinel())
        ).first()
        if min_id is None:
            return
        watermark = self._highest_line(load - 1) if load else _NULL_LINE_ID - 1
        if min_id <= watermark:
            existing_df = self.read().where(
                F.col("line_id").between(min_id, max_id) | F.isnull("line_id")
            )
            join_cond = [
                rejects[name].eqNullSafe(existing_df[name]) for name in self.layout.key
            ]
            rejects = rejects.join(existing_df, join_cond, "left_anti")
        self.append(rejects, load)
        (self.load_folder(load) / f"{_MAX_LINE_PREFIX}{max(max_id, watermark)}").make()

    def _highest_line(self, load: int) -> int:
        if marker := self.load_folder(load).last_name(f"{_MAX_LINE_PREFIX}*"):
            return int(marker.removeprefix(_MAX_LINE_PREFIX))
        return (
            self.read()
            .agg(F.coalesce(F.max("line_id"), F.lit(_NULL_LINE_ID)))
            .first()[0]
        )

    @contextmanager
    def screening(self, log: Log, lines: DataFrame) -> Iterator[DataFrame]:
        """Yield the parsed valid lines while quarantining invalid ones in the background."""
        with meanwhile(self.spark, lambda: self.add(log.rejects(lines))):
            yield log.valid(lines)
