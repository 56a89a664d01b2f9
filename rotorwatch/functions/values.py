"""Column expressions for sensor values, sensor names and codes."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from rotorwatch.functions import ColumnOrName, as_column


def nan_to_null(value: ColumnOrName) -> Column:
    """Replace NaN with null, since fills and aggregates skip nulls but not NaN."""
    return F.nanvl(value, F.lit(None))


def flag(condition: Column) -> Column:
    """Return 1 where `condition` is true, and 0 where it is false or null."""
    return F.when(condition, 1).otherwise(0)


def count_nulls(columns: Iterable[str]) -> Column:
    """Count the nulls across `columns` in each row."""
    return F.expr(" + ".join(f"int(`{column}` IS NULL)" for column in columns))


def is_complete(columns: Iterable[str]) -> Column:
    """Return true for rows where none of the numeric `columns` is null or NaN."""
    return F.expr(
        " AND ".join(f"nanvl(`{column}`, NULL) IS NOT NULL" for column in columns)
    )


def normalize_sensor_name(raw_name: ColumnOrName) -> Column:
    """The sensor behind a header: `WEC: ava. windspeed` is `wec_ava_windspeed`."""
    return F.lower(F.translate(raw_name, " .:", "_"))


def wrap_to_int8(value: ColumnOrName) -> Column:
    """Wrap an integer to the signed 8-bit range: 128 becomes -128, and 604 becomes 92."""
    return (as_column(value).bitwiseAND(255).bitwiseXOR(128) - 128).cast("int")


def concat_codes(codes: ColumnOrName) -> Column:
    """Join an array of fault codes into a comma-separated string."""
    return F.array_join(codes, ",")


def matches_code_pattern(codes: ColumnOrName, pattern: str) -> Column:
    """Check whether a regex matches anywhere in the joined codes, so `F1` also matches `F10`."""
    return concat_codes(codes).rlike(pattern)


def collect_in_order(value: ColumnOrName, order: ColumnOrName) -> Column:
    """Collect a group's values into an array sorted by `order`. Use only on bounded-size groups."""
    pairs = F.collect_list(
        F.struct(as_column(order).alias("rank"), as_column(value).alias("item"))
    )
    return F.sort_array(pairs)["item"]
