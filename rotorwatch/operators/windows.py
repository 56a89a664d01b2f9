"""Window operations on ordered series: row numbering, forward fill and lag/lead."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rotorwatch.functions.times import minutes_between, seconds_between
from rotorwatch.operators.series import (
    Series,
    lead,
    last_non_null,
    lag,
    row_index,
    series_sum,
)
from rotorwatch.session import materialize

# Pages that end within this many rows use a top-k query, which avoids shuffling the table.
_SHALLOW_PAGE_LIMIT = 10_000


def add_row_number(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], output_col: str
) -> DataFrame:
    """Add a consecutive, zero-based row number within each series as `output_col`."""
    return Series.balanced(df, keys, order_by).with_columns({output_col: row_index()})


def forward_fill(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    fill_cols: Sequence[str],
) -> DataFrame:
    """Replace nulls in `fill_cols` with the last non-null value, with no limit on its age."""
    fill_aggs = {column: last_non_null(column) for column in fill_cols}
    return Series.balanced(df, keys, order_by).with_columns(fill_aggs)


def time_since_previous(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], time_col: str = "ts"
) -> DataFrame:
    """Add `seconds_since_previous`: null on a series' first row, negative for out-of-order times."""
    return (
        Series.balanced(df, keys, order_by)
        .with_columns({"_before": lag(time_col)})
        .withColumn("seconds_since_previous", seconds_between("_before", time_col))
        .drop("_before")
    )


def state_durations(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], time_col: str = "ts"
) -> DataFrame:
    """Add a zero-based `record_id` and the duration until the next row in seconds and minutes."""
    durations = {
        "duration_seconds": seconds_between(time_col, "_until"),
        "duration_minutes": minutes_between(time_col, "_until"),
    }
    return (
        Series.balanced(df, keys, order_by)
        .with_columns({"record_id": row_index(), "_until": lead(time_col)})
        .withColumns(durations)
        .drop("_until")
    )


def shift_to_previous_timestamp(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], time_col: str = "ts"
) -> DataFrame:
    """Lag `time_col` by one row, keeping the original as `own_ts`. Drops each series' first row."""
    return (
        Series.balanced(df.withColumn("own_ts", F.col(time_col)), keys, order_by)
        .with_columns({time_col: lag(time_col)})
        .where(F.isnotnull(time_col))
    )


def compress_runs(
    df: DataFrame, keys: Sequence[str], state_cols: Sequence[str], time_col: str = "ts"
) -> DataFrame:
    """Run-length encode consecutive rows with the same `state_cols`, using null-safe equality.

    `df` must have at most one row per series and second. Each run has a `start_ts`, an `end_ts`
    (the next run's start, or null for the last run) and a row count in `records`.
    """
    state = F.struct(*state_cols)
    lagged = Series.by_day(df, keys, time_col).with_columns(
        {"_before": lag(state), "_index": row_index(), "_length": series_sum(F.lit(1))}
    )
    run_starts = materialize(
        lagged.where(~state.eqNullSafe(F.col("_before"))).drop("_before")
    )
    return (
        Series.by_day(run_starts, keys, time_col)
        .with_columns({"end_ts": lead(time_col), "_next_index": lead("_index")})
        .select(
            *keys,
            F.col(time_col).alias("start_ts"),
            "end_ts",
            *state_cols,
            (F.coalesce("_next_index", "_length") - F.col("_index")).alias("records"),
        )
    )


def page(df: DataFrame, order_by: Sequence[str], offset: int, size: int) -> DataFrame:
    """Return up to `size` rows starting at `offset`, with their zero-based position as `seq_no`."""
    if offset < 0 or size < 1:
        raise ValueError(f"no page has offset {offset} and size {size}")
    if offset + size <= _SHALLOW_PAGE_LIMIT:
        position = F.row_number().over(Window.orderBy(*order_by)).cast("bigint") - 1
        numbered = (
            df.orderBy(*order_by).limit(offset + size).withColumn("seq_no", position)
        )
    else:
        numbered = add_row_number(df, [], order_by, "seq_no")
    is_on_page = F.col("seq_no").between(offset, offset + size - 1)
    return numbered.where(is_on_page).select("seq_no", *df.columns)
