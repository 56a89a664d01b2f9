"""Skew-resistant window calculations over series of any length.

A window partitioned by turbine processes a turbine's whole history in one task, and one turbine
may hold a third of the fleet's rows. `Series` splits each series into consecutive blocks instead:

1. a window runs within each block, in parallel;
2. each block is aggregated to one summary row, and a second window over the summaries computes the
   carry-over from other blocks, such as the last non-null value or the running count;
3. the two results are joined on the block key, reusing the first window's partitioning.

The result matches that of a plain window, regardless of the block boundaries.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

import numpy as np
from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampNTZType

from rotorwatch.functions import ColumnOrName, as_column
from rotorwatch.functions.times import to_epoch_micros
from rotorwatch.session import get_parallelism

# The number of blocks scales with the cluster's parallelism, within these limits.
_MIN_BLOCKS = 32
_MAX_BLOCKS = 8192
_SAMPLES_PER_BLOCK = 24

# Above this value, distinct integers can round to the same double.
_MAX_EXACT_DOUBLE_INT = 2**53

_START = Window.unboundedPreceding
_END = Window.unboundedFollowing


@dataclass(frozen=True)
class _Aggregator:
    """Functions to aggregate an ordered window, aggregate an unordered block, and merge results."""

    ordered: Callable[[Column], Column]
    unordered: Callable[[Column, Column], Column]
    merge: Callable[[Column, Column], Column]


_SUM = _Aggregator(
    ordered=F.sum,
    unordered=lambda value, _: F.sum(value),
    merge=lambda local, carry: F.coalesce(local + carry, local, carry),
)
_MAX = _Aggregator(
    ordered=F.max, unordered=lambda value, _: F.max(value), merge=F.greatest
)
_LAST_NON_NULL = _Aggregator(
    ordered=lambda value: F.last(value, ignorenulls=True),
    unordered=lambda value, sort_key: F.max_by(
        value, F.when(F.isnotnull(value), sort_key)
    ),
    merge=F.coalesce,
)
_FIRST = _Aggregator(ordered=F.first, unordered=F.min_by, merge=F.coalesce)


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate over the window frame from `first` to `last`, relative to the current row."""

    value: Column
    fold: _Aggregator
    first: int
    last: int


def row_index() -> RunningAggregate:
    """Return the row's zero-based index within its series."""
    zero_based_count = replace(
        _SUM, merge=lambda local, carry: _SUM.merge(local, carry) - 1
    )
    return RunningAggregate(F.lit(1), zero_based_count, _START, 0)


def running_sum(value: ColumnOrName) -> RunningAggregate:
    """Return the cumulative sum up to and including the current row."""
    return RunningAggregate(as_column(value), _SUM, _START, 0)


def series_sum(value: ColumnOrName) -> RunningAggregate:
    """Return the sum over the whole series."""
    return RunningAggregate(as_column(value), _SUM, _START, _END)


def running_max_before(value: ColumnOrName) -> RunningAggregate:
    """Return the maximum over all preceding rows."""
    return RunningAggregate(as_column(value), _MAX, _START, -1)


def series_max(value: ColumnOrName) -> RunningAggregate:
    """Return the maximum over the whole series."""
    return RunningAggregate(as_column(value), _MAX, _START, _END)


def last_non_null(value: ColumnOrName) -> RunningAggregate:
    """Return the last non-null value at or before the current row, with no lookback limit."""
    return RunningAggregate(as_column(value), _LAST_NON_NULL, _START, 0)


def lag(value: ColumnOrName) -> RunningAggregate:
    """Return the previous row's value. Wrap nullable values in a struct."""
    return RunningAggregate(as_column(value), _LAST_NON_NULL, _START, -1)


def lead(value: ColumnOrName) -> RunningAggregate:
    """Return the next row's value. Wrap nullable values in a struct."""
    return RunningAggregate(as_column(value), _FIRST, 1, 1)


@dataclass(frozen=True)
class Series:
    """Rows partitioned by `keys`, sorted by `order` and split into blocks.

    Together, `keys` and `order` must uniquely identify a row. The input is read more than once, so
    materialize it first if it is expensive to compute.
    """

    frame: DataFrame
    keys: Sequence[str]
    order: Sequence[str]
    blocks: Sequence[str]
    is_cut: Column

    @classmethod
    def by_day(cls, df: DataFrame, keys: Sequence[str], time_col: str) -> "Series":
        """Split into daily blocks. Use when one row per tick or second bounds the block size."""
        for key in keys:
            # Spark infers this filter only for the summary branch. Applying it to all rows lets
            # both branches reuse the shuffles upstream of `df`.
            df = df.where(F.isnotnull(key))
        return cls(
            df.withColumn("_day", F.to_date(time_col)),
            keys,
            [time_col],
            ["_day"],
            F.lit(True),
        )

    @classmethod
    def balanced(
        cls, df: DataFrame, keys: Sequence[str], order: Sequence[str]
    ) -> "Series":
        """Split so that no block greatly exceeds the mean rows per task, regardless of skew.

        One pass over the key and order columns samples the row distribution. A series that is too
        large for one block is range-partitioned on the first order column. If a single value of
        that column is also skewed, it is split on the next one. All other series remain a single
        block and need no summary.
        """
        block_count = min(
            max(2 * get_parallelism(df.sparkSession), _MIN_BLOCKS), _MAX_BLOCKS
        )
        split_exprs = [
            F.hash(*keys) if keys else F.lit(0),
            *(_as_double(df, name) for name in order),
        ]
        samples = _sample_rows(
            df, split_exprs, F.xxhash64(*keys, *order), block_count * _SAMPLES_PER_BLOCK
        )
        samples_per_block = max(len(samples) // block_count, 1)

        skewed = _skewed_values(samples[:, 0], samples_per_block)
        is_split = needs_split = split_exprs[0].isin(skewed)
        block_cols = []
        for level, expr in enumerate(split_exprs[1:], start=1):
            samples = samples[np.isin(samples[:, level - 1], skewed)]
            skewed = _skewed_values(samples[:, level], samples_per_block)
            edges = [
                *np.sort(samples[:, level])[::samples_per_block],
                *skewed,
                *np.nextafter(skewed, np.inf),
            ]
            block_cols.append(f"_block{level}")
            df = _with_range_id(df, block_cols[-1], F.when(needs_split, expr), edges)
            if not skewed:
                break
            needs_split &= expr.isin(skewed)
        return cls(df, keys, order, block_cols, is_split)

    def with_columns(self, columns: Mapping[str, RunningAggregate]) -> DataFrame:
        """Add or replace columns, all in one pass."""
        block_keys = [*self.keys, *self.blocks]
        block_window = Window.partitionBy(*block_keys).orderBy(*self.order)
        summary_window = Window.partitionBy(*self.keys).orderBy(*self.blocks)
        sort_key = (
            F.struct(*self.order) if len(self.order) > 1 else F.col(self.order[0])
        )

        local_exprs = {}
        summary_exprs = []
        carry_exprs = {}
        merged_exprs = {}
        for idx, (name, aggregate) in enumerate(columns.items()):
            aggregator = aggregate.fold
            start = aggregate.first
            end = aggregate.last
            local_col = f"_own{idx}"
            carry_col = f"_inherited{idx}"
            local_exprs[local_col] = aggregator.ordered(aggregate.value).over(
                block_window.rowsBetween(start, end)
            )
            summary_exprs.append(
                aggregator.unordered(aggregate.value, sort_key).alias(carry_col)
            )
            carry_window = summary_window.rowsBetween(start, -1 if end == 0 else end)
            carry_exprs[carry_col] = aggregator.ordered(F.col(carry_col)).over(
                carry_window
            )
            if end == _END:
                # The summaries of a whole series already include the current block.
                merged_exprs[name] = F.coalesce(carry_col, local_col)
            else:
                merged_exprs[name] = aggregator.merge(
                    F.col(local_col), F.col(carry_col)
                )

        summary_df = (
            self.frame.where(self.is_cut).groupBy(block_keys).agg(*summary_exprs)
        )
        return (
            self.frame.withColumns(local_exprs)
            .join(summary_df.withColumns(carry_exprs), block_keys, "left")
            .withColumns(merged_exprs)
            .select(*dict.fromkeys([*self.frame.columns, *columns]))
            .drop(*self.blocks)
        )


def _as_double(df: DataFrame, column: str) -> Column:
    if isinstance(df.schema[column].dataType, TimestampNTZType):
        return to_epoch_micros(column).cast("double")
    # Adding zero normalizes -0.0 to 0.0, since the two sort as equal.
    return F.col(column).cast("double") + 0.0


def _sample_rows(
    df: DataFrame, exprs: Sequence[Column], row_hash: Column, sample_size: int
) -> np.ndarray:
    """Collect `exprs` for a uniform sample of at most `sample_size` rows, with NaN for null.

    Rows are hashed into `sample_size` buckets, and the row with the lowest hash is taken from each.
    Unlike fractional sampling this needs no row count, and unlike a quantile sketch it has no
    single-task merge step.
    """
    sample_aggs = [
        F.min_by(expr, row_hash).alias(f"axis{idx}") for idx, expr in enumerate(exprs)
    ]
    sample_df = df.groupBy(F.pmod(row_hash, F.lit(sample_size)).alias("lot")).agg(
        *sample_aggs
    )
    return np.array(sample_df.drop("lot").collect(), dtype=float).reshape(
        -1, len(exprs)
    )


def _skewed_values(samples: np.ndarray, samples_per_block: int) -> list[float]:
    values, counts = np.unique(samples, return_counts=True)
    return values[
        (counts > samples_per_block) & (np.abs(values) < _MAX_EXACT_DOUBLE_INT)
    ].tolist()


def _with_range_id(
    df: DataFrame, output_col: str, value: Column, edges: Sequence[float]
) -> DataFrame:
    """Bucketize `value` by `edges` into `output_col`. Nulls get -1 so that they sort first."""
    splits = sorted(
        {-np.inf, 0.0, np.inf, *(float(edge) for edge in edges if np.isfinite(edge))}
    )
    bucketizer = Bucketizer(
        splits=splits, inputCol="_value", outputCol=output_col, handleInvalid="keep"
    )
    bucketed_df = bucketizer.transform(df.withColumn("_value", value))
    return bucketed_df.withColumn(
        output_col, F.coalesce(F.col(output_col).cast("int"), F.lit(-1))
    ).drop("_value")
