"""Parsing, rounding and arithmetic for turbine timestamps.

Turbine clocks have no time zone or daylight saving, so every timestamp is a `timestamp_ntz`.
Spark's `date_trunc`, `date_format` and `timestamp_diff` convert these through the session time
zone, shifting values that fall in a DST gap. The functions here are time zone independent.
"""

import re
from datetime import datetime, timedelta
from itertools import count

from pyspark.sql import Column
from pyspark.sql import functions as F

from rotorwatch.functions import ColumnOrName, as_column

# Maps each pattern token to its datetime field and the regex for its digits.
_PATTERN_FIELDS = {
    "yyyy": ("year", "(?!0000)[0-9]{4}"),
    "MM": ("month", "[0-9]{2}"),
    "M": ("month", "[0-9]{1,2}"),
    "dd": ("day", "[0-9]{2}"),
    "d": ("day", "[0-9]{1,2}"),
    "HH": ("hour", "[0-9]{2}"),
    "H": ("hour", "[0-9]{1,2}"),
    "mm": ("minute", "[0-9]{2}"),
    "ss": ("second", "[0-9]{2}"),
}


def parse_time(text: ColumnOrName, pattern: str) -> Column:
    """Parse a timestamp, returning null unless it is valid and matches `pattern` exactly.

    The input is not trimmed and there is no fallback format, as guessing could swap day and month.
    """
    regex, group_numbers = "", count(1)
    fields = {"hour": "0", "minute": "0", "second": "0"}
    for token in re.split("([A-Za-z]+)", pattern):
        if token in _PATTERN_FIELDS:
            field, digits = _PATTERN_FIELDS[token]
            regex += f"({digits})"
            fields[field] = f"${next(group_numbers)}"
        elif token.isalpha():
            raise ValueError(
                f"{token!r} in the time pattern {pattern!r} is not supported"
            )
        else:
            regex += re.escape(token)
    if not {"year", "month", "day"} <= fields.keys():
        raise ValueError(f"the time pattern {pattern!r} lacks a year, month or day")
    replacement = "{year}-{month}-{day} {hour}:{minute}:{second}".format(**fields)
    # Non-matching input falls through to `.*`, leaving the groups empty so the cast returns null.
    return F.regexp_replace(text, rf"(?s)\A(?:{regex}\z|.*)", replacement).try_cast(
        "timestamp_ntz"
    )


def format_time(ts: ColumnOrName) -> Column:
    """Format a timestamp as `yyyy-MM-dd HH:mm:ss`, truncating fractional seconds."""
    return F.substring_index(as_column(ts).cast("string"), ".", 1)


def time_literal(value: datetime) -> Column:
    """Convert a Python datetime to a `timestamp_ntz` literal."""
    return F.expr(f"TIMESTAMP_NTZ '{value.isoformat(' ')}'")


def interval(duration: timedelta) -> Column:
    """Convert a Python timedelta to a day-time interval that can be added to timestamps."""
    seconds = f"{duration.seconds}.{duration.microseconds:06}"
    return F.expr(f"make_dt_interval({duration.days}, 0, 0, {seconds})")


def _epoch() -> Column:
    return time_literal(datetime(1970, 1, 1))


def _exact_seconds(start: ColumnOrName, end: ColumnOrName) -> Column:
    return (as_column(end) - as_column(start)).cast("decimal(18, 6)")


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the whole seconds from `start` to `end`, negative if `end` is earlier."""
    return (as_column(end) - as_column(start)).cast("bigint")


def minutes_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the fractional minutes from `start` to `end`."""
    return _exact_seconds(start, end).cast("double") / 60


def steps_since_epoch(ts: ColumnOrName, step: timedelta) -> Column:
    """Return the fractional number of `step` intervals since the Unix epoch."""
    return _exact_seconds(_epoch(), ts).cast("double") / step.total_seconds()


def round_time(ts: ColumnOrName, step: timedelta) -> Column:
    """Round a timestamp to the nearest multiple of `step`. Ties round to even to avoid bias."""
    return _epoch() + interval(step) * F.rint(steps_since_epoch(ts, step)).cast(
        "bigint"
    )


def time_bucket_index(ts: ColumnOrName, bucket_size: timedelta) -> Column:
    """Return the index of the epoch-aligned time bucket that contains `ts`."""
    return F.floor(steps_since_epoch(ts, bucket_size))


def floor_time(ts: ColumnOrName, step: timedelta) -> Column:
    """Round a timestamp down to a multiple of `step`."""
    return _epoch() + interval(step) * time_bucket_index(ts, step)


def count_ticks(start: ColumnOrName, end: ColumnOrName, step: timedelta) -> Column:
    """Count the multiples of `step` between `start` and `end`, inclusive."""
    return F.greatest(
        time_bucket_index(end, step) - F.ceil(steps_since_epoch(start, step)) + 1,
        F.lit(0),
    )


def to_epoch_micros(ts: ColumnOrName) -> Column:
    """Convert a timestamp to epoch microseconds."""
    return (_exact_seconds(_epoch(), ts) * 1_000_000).cast("bigint")


def to_epoch_ns(ts: ColumnOrName) -> Column:
    """Convert a timestamp to epoch nanoseconds, or null on overflow (outside years 1677-2262)."""
    return F.try_multiply(to_epoch_micros(ts), F.lit(1000))


def from_epoch_ns(nanoseconds: ColumnOrName) -> Column:
    """Convert epoch nanoseconds to a timestamp with microsecond precision."""
    micros = F.call_function("div", as_column(nanoseconds), F.lit(1000))
    return _epoch() + interval(timedelta(microseconds=1)) * micros
