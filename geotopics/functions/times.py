"""Helpers for UTC timestamps stored as `timestamp_ntz`. None of them depends on the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import col, hour, lit, make_dt_interval, regexp_extract


def timestamp_literal(text: str) -> Column:
    """Create a timestamp literal from a string such as `2025-03-24 00:00:00`."""
    return lit(text).cast("timestamp_ntz")


def to_day(timestamp_col: str) -> Column:
    """Return the date of a timestamp."""
    return col(timestamp_col).cast("date")


def hour_start(timestamp_col: str) -> Column:
    """Truncate a timestamp to the hour."""
    return to_day(timestamp_col).cast("timestamp_ntz") + make_dt_interval(
        hours=hour(timestamp_col)
    )


def interval_seconds(seconds: int) -> Column:
    """Create an interval of the given number of seconds."""
    return make_dt_interval(secs=lit(seconds))


def seconds_between(start: Column, end: Column) -> Column:
    """Return the number of whole seconds from `start` to `end`."""
    return (end - start).cast("bigint")


def epoch_seconds(timestamp_col: str) -> Column:
    """Return the number of whole seconds since the Unix epoch."""
    return seconds_between(timestamp_literal("1970-01-01 00:00:00"), col(timestamp_col))


def parse_feed_time(text: Column) -> Column:
    """Parse a timestamp of the form `2025-03-03T06:15:11Z`, returning null for anything else."""
    without_zone = regexp_extract(text, r"^(\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d)Z\z", 1)
    return without_zone.try_cast("timestamp_ntz")
