"""Interval, as-of and lookup joins that distribute skewed series across tasks."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rotorwatch.functions.times import interval, time_bucket_index
from rotorwatch.operators.episodes import END, START
from rotorwatch.operators.series import Series, last_non_null
from rotorwatch.session import materialize, get_parallelism
from rotorwatch.settings import HOUR

# Broadcast limits: row count, and total bytes in string, binary and nested columns.
BROADCAST_ROWS = 500_000
BROADCAST_BYTES = 8 << 20
ROWS_PER_SALT = 1_000


def join_intervals(
    df: DataFrame,
    intervals_df: DataFrame,
    keys: Sequence[str],
    time: str | tuple[str, str],
    how: str = "inner",
    before: timedelta = timedelta(0),
    after: timedelta = timedelta(0),
    slot: timedelta = HOUR,
) -> DataFrame:
    """Join rows to the intervals of their series, from `start_ts - before` to `end_ts + after`.

    `time` names a timestamp column, or the start and end columns of a range that lies within one
    time bucket of width `slot`. Intervals are exploded to one row per bucket they overlap, which
    makes this an equi-join: each row is compared only with nearby intervals, and a skewed series
    is distributed across its buckets.

    There are far fewer intervals than rows in their source log, which Spark cannot estimate. They
    are therefore counted and broadcast if small, to avoid shuffling `df`. Otherwise Spark's
    adaptive skew join, which supports both join types, splits any skewed bucket.
    """
    if how not in ("inner", "left"):
        raise ValueError(f"an interval join is 'inner' or 'left', not {how!r}")
    start_col, end_col = (time, time) if isinstance(time, str) else time
    lower = F.col(START) - interval(before)
    upper = F.col(END) + interval(after)
    buckets = F.explode(
        F.sequence(time_bucket_index(lower, slot), time_bucket_index(upper, slot))
    )
    key_aliases = {name: f"_interval_{name}" for name in (*keys, "_slot")}
    bucketed_df = materialize(
        intervals_df.withColumn("_slot", buckets).withColumnsRenamed(key_aliases)
    )
    bucketed_df = broadcast_if_small(bucketed_df)
    conditions = [F.col(key) == F.col(alias) for key, alias in key_aliases.items()]
    return (
        df.withColumn("_slot", time_bucket_index(start_col, slot))
        .join(
            bucketed_df,
            [*conditions, F.col(end_col) >= lower, F.col(start_col) <= upper],
            how,
        )
        .drop("_slot", *key_aliases.values())
    )


def join_as_of(
    df: DataFrame,
    states_df: DataFrame,
    keys: Sequence[str],
    time: str,
    order: str,
    name: str,
) -> DataFrame:
    """Add the series' latest state at or before each row, as the struct column `name`.

    Both inputs must have the `time` and `order` columns; ties on `time` resolve to the last state
    by `order`. The inputs are unioned and forward-filled, which avoids generating row pairs.
    """
    state = F.struct(*(column for column in states_df.columns if column not in keys))
    union_df = df.withColumn("_is_row", F.lit(1)).unionByName(
        states_df.select(
            *keys, time, order, F.lit(0).alias("_is_row"), state.alias(name)
        ),
        allowMissingColumns=True,
    )
    return (
        Series.balanced(union_df, keys, [time, "_is_row", order])
        .with_columns({name: last_non_null(name)})
        .where(F.col("_is_row") == 1)
        .drop("_is_row")
    )


def join_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    salt_by: str,
    how: str = "inner",
    row_counts: str | None = None,
) -> DataFrame:
    """Join `df` to `lookup_df`, a materialized table with one row per join key.

    The lookup table is broadcast if it is small. Otherwise only the skewed keys are salted: their
    lookup rows are replicated per salt, and rows of `df` are assigned a salt by hashing `salt_by`.
    Finding the skewed keys takes a pass over `df`, unless `row_counts` names a column of
    `lookup_df` that already holds each key's row count.
    """
    if _is_broadcastable(lookup_df):
        return df.join(F.broadcast(lookup_df), list(keys), how)
    if row_counts is None:
        counts_df = df.groupBy(*keys).agg(F.count("*").alias("_rows"))
    else:
        counts_df = lookup_df.select(*keys, F.col(row_counts).alias("_rows"))
    skewed_keys_df = F.broadcast(materialize(_find_skewed_keys(counts_df, keys)))
    num_salts = F.coalesce("_salts", F.lit(1))

    def add_salt(side_df: DataFrame, salt: Column) -> DataFrame:
        return (
            side_df.join(skewed_keys_df, list(keys), "left")
            .withColumn("_salt", salt)
            .drop("_salts")
        )

    replicated_df = add_salt(lookup_df, F.explode(F.sequence(F.lit(0), num_salts - 1)))
    salted_df = add_salt(df, F.pmod(F.hash(salt_by), num_salts))
    return salted_df.join(replicated_df.hint("merge"), [*keys, "_salt"], how).drop(
        "_salt"
    )


def _find_skewed_keys(counts_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the most frequent keys above `ROWS_PER_SALT` rows, with their salt counts.

    The limit is one key per task, since no more keys than that can exceed the mean rows per task.
    """
    num_tasks = get_parallelism(counts_df.sparkSession)
    num_salts = F.least(F.ceil(F.col("_rows") / ROWS_PER_SALT), F.lit(num_tasks)).cast(
        "int"
    )
    return (
        counts_df.where(F.col("_rows") > ROWS_PER_SALT)
        .orderBy(F.desc("_rows"))
        .limit(num_tasks)
        .select(*keys, num_salts.alias("_salts"))
    )


def filter_by_keys(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Keep the rows whose key is in `keys_df`, a materialized table of evenly distributed keys.

    The key table is broadcast if it is small, to avoid shuffling `df`.
    """
    return df.join(broadcast_if_small(keys_df), keys_df.columns, "left_semi")


def broadcast_if_small(materialized: DataFrame) -> DataFrame:
    """Hint a broadcast join if the input is within the limits, and a sort-merge join otherwise.

    Large inputs need a hint too: Spark estimates their size from the compressed source files, and
    might collect them to the driver for a broadcast regardless of their actual row count.
    """
    return (
        F.broadcast(materialized)
        if _is_broadcastable(materialized)
        else materialized.hint("merge")
    )


def _is_broadcastable(materialized: DataFrame) -> bool:
    size_exprs = [
        F.sum(F.octet_length(materialized[name].cast("string")))
        for name, dtype in materialized.dtypes
        if dtype.startswith(("string", "binary", "array", "map", "struct"))
    ]
    row_count, *byte_sizes = materialized.agg(F.count("*"), *size_exprs).first()
    return (
        row_count <= BROADCAST_ROWS and sum(filter(None, byte_sizes)) <= BROADCAST_BYTES
    )
