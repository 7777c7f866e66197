"""Arithmetic on timezone-naive timestamps. Results are independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_POINT = 15


def seconds_interval(seconds: int | Column) -> Column:
    """Return an interval of the given number of seconds."""
    return F.expr("INTERVAL 1 SECOND") * seconds


def seconds_between(start: Column, end: Column) -> Column:
    """Return the elapsed seconds from ``start`` to ``end``, including fractional seconds."""
    return (end - start).cast("decimal(18, 6)").cast("double")


def floor_timestamp(timestamp: Column | str, window_seconds: int) -> Column:
    """Round the timestamp down to a multiple of ``window_seconds``."""
    return F.window(timestamp, f"{window_seconds} seconds")["start"]
