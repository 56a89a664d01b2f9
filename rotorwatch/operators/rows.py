"""Row-level flags, filters and deduplication."""

from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rotorwatch.functions.times import time_literal
from rotorwatch.operators.windows import add_row_number
from rotorwatch.schema import CLOCK_SENSOR, ERROR_SENSOR, HAS_MISSING
from rotorwatch.session import materialize
from rotorwatch.settings import Period


def flag_errors(df: DataFrame, error_code_col: str = ERROR_SENSOR) -> DataFrame:
    """Add `has_error`. Only error code 0 confirms a valid reading, so a null code yields 1."""
    return df.withColumn(
        "has_error", F.when(F.col(error_code_col) == 0, 0).otherwise(1)
    )


def flag_missing(df: DataFrame, indicator_col: str = CLOCK_SENSOR) -> DataFrame:
    """Add `has_missing`, which is 1 where `indicator_col` is null."""
    return df.withColumn(HAS_MISSING, F.isnull(indicator_col).cast("int"))


def null_unless(df: DataFrame, condition: Column, columns: Iterable[str]) -> DataFrame:
    """Set `columns` to null in the rows where `condition` is not true."""
    return df.withColumns(
        {column: F.when(condition, F.col(column)) for column in columns}
    )


def mask_missing(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Set `columns` to null where `has_missing` is set, so that filled values do not hide a gap."""
    return null_unless(df, F.col(HAS_MISSING) == 0, columns)


def filter_observed(df: DataFrame) -> DataFrame:
    """Keep the rows with an observed reading, where `has_missing` is 0."""
    return df.where(F.col(HAS_MISSING) == 0)


def filter_to_period(df: DataFrame, period: Period, time_col: str = "ts") -> DataFrame:
    """Keep the rows within `period`, inclusive of both bounds."""
    return df.where(
        F.col(time_col).between(time_literal(period.start), time_literal(period.end))
    )


def filter_after_period(
    df: DataFrame, period: Period, time_col: str = "ts"
) -> DataFrame:
    """Keep the rows after the end of `period`."""
    return df.where(F.col(time_col) > time_literal(period.end))


def filter_by_values(df: DataFrame, column: str, values: Iterable) -> DataFrame:
    """Keep the rows whose `column` is in `values`."""
    return df.where(F.col(column).isin(list(values)))


def keep_first(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Keep the first row per key. Partial aggregation reduces duplicates before the shuffle."""
    return _deduplicate(df, keys, order, F.min_by)


def keep_last(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Keep the last row per key. Partial aggregation reduces duplicates before the shuffle."""
    return _deduplicate(df, keys, order, F.max_by)


def _deduplicate(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    agg_func: Callable[..., Column],
) -> DataFrame:
    values = F.struct(*(column for column in df.columns if column not in keys))
    sort_key = F.struct(*order) if len(order) > 1 else order[0]
    # This sort-based aggregation is fastest with the most granular key, usually a timestamp, first.
    deduplicated_df = df.groupBy(*reversed(keys)).agg(
        agg_func(values, sort_key).alias("_row")
    )
    return deduplicated_df.select(*keys, "_row.*").select(df.columns)


def distinct_values(df: DataFrame, column: str, order: str) -> DataFrame:
    """Return the distinct values of `column`, ranked by first appearance.

    Each value has `first_seen` (its minimum `order` value), `first_seen_no` (its zero-based rank
    by `first_seen`) and `occurrences` (its row count).
    """
    distinct_df = df.groupBy(column).agg(
        F.min(order).alias("first_seen"), F.count("*").alias("occurrences")
    )
    return add_row_number(materialize(distinct_df), [], ["first_seen"], "first_seen_no")


def sort_by_time(df: DataFrame, keys: Sequence[str], time_col: str = "ts") -> DataFrame:
    """Sort each series by time. A long series may span consecutive partitions."""
    return df.orderBy(*keys, time_col)
