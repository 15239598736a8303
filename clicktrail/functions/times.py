"""Epoch-millisecond helpers that do not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

MS_PER_SECOND = 1000
MS_PER_DAY = 86_400_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def floor_div(ms: Column | str, step_ms: int) -> Column:
    """``floor(ms / step)`` on longs, correct for negative times too."""
    ms = _col(ms)
    return F.floor(ms / F.lit(step_ms)).cast("bigint")


def utc_day(ms: Column | str) -> Column:
    """UTC calendar date of an epoch-millisecond instant."""
    return F.date_from_unix_date(floor_div(ms, MS_PER_DAY).cast("int"))


def format_epoch_millis(ms: Column | str) -> Column:
    """Render epoch milliseconds as ``yyyy-MM-dd HH:mm:ss`` in UTC.

    Milliseconds are dropped by rounding toward the earlier second, so -1 ms
    renders as ``1969-12-31 23:59:59``.  The text is assembled from the UTC
    date and the second of the day, so it is the same whatever the session
    time zone is.
    """
    ms = _col(ms)
    second_of_day = F.pmod(floor_div(ms, MS_PER_SECOND), F.lit(86_400))
    clock = F.format_string(
        "%02d:%02d:%02d",
        (second_of_day / 3600).cast("int"),
        ((second_of_day % 3600) / 60).cast("int"),
        (second_of_day % 60).cast("int"),
    )
    return F.when(ms.isNotNull(), F.concat_ws(" ", utc_day(ms).cast("string"), clock))


def millis_to_timestamp(ms: Column | str) -> Column:
    """Epoch milliseconds as a Spark TIMESTAMP (an instant)."""
    return F.timestamp_millis(_col(ms))


# Report time formats: the default, and the long form with weekday and zone.
REPORT_PATTERN = "yyyy-MM-dd HH:mm:ss"
LONG_PATTERN = "EEE MMM dd HH:mm:ss 'UTC' yyyy"


def utc_wall_clock(ms: Column | str) -> Column:
    """Epoch milliseconds as a TIMESTAMP_NTZ holding the UTC wall-clock time
    (milliseconds added to the epoch, with no time-zone conversion)."""
    return F.timestamp_add("MILLISECOND", _col(ms), F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'"))


def format_epoch_millis_as(ms: Column | str, pattern: str = LONG_PATTERN) -> Column:
    """Render epoch milliseconds in UTC with a datetime pattern, whatever the
    session time zone; ``LONG_PATTERN`` gives ``Tue Mar 05 09:23:09 UTC 2024``."""
    return F.date_format(utc_wall_clock(ms), pattern)
