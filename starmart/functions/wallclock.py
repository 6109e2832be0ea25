"""Wall-clock timestamp arithmetic that is independent of the session time zone.

Spark's ``date_trunc``, ``date_format`` and ``timestampdiff`` convert a TIMESTAMP_NTZ through the
session time zone, which shifts times inside a daylight-saving gap. These helpers avoid all three.
"""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    dayofmonth,
    hour,
    lit,
    make_dt_interval,
    month,
    pmod,
    unix_date,
    weekday,
    year,
)

MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3_600 * MICROS_PER_SECOND
MICROS_PER_DAY = 24 * MICROS_PER_HOUR

# Calendar parts in the datetime dimension's column order; weekday is 0 (Monday) to 6 (Sunday).
CALENDAR_PARTS = {
    "hour": hour,
    "day": dayofmonth,
    "month": month,
    "year": year,
    "weekday": weekday,
}


def day_start(timestamp: Column) -> Column:
    """Truncate a date or timestamp to midnight."""
    return timestamp.cast("date").cast("timestamp_ntz")


def hour_start(timestamp: Column) -> Column:
    """Truncate a timestamp to the hour."""
    return day_start(timestamp) + make_dt_interval(hours=hour(timestamp))


def hour_id(timestamp: Column) -> Column:
    """Return a timestamp's hour as the integer YYYYMMDDHH."""
    day = (year(timestamp).cast("long") * 100 + month(timestamp)) * 100 + dayofmonth(
        timestamp
    )
    return day * 100 + hour(timestamp)


def micros_of_day(timestamp: Column) -> Column:
    """Return microseconds since midnight, scaling first because intervals cast to whole seconds."""
    return ((timestamp - day_start(timestamp)) * MICROS_PER_SECOND).cast("long")


def timestamp_from_day_micros(day: Column, micros: Column) -> Column:
    """Build a timestamp from a date and microseconds since midnight."""
    return day_start(day) + lit(timedelta(microseconds=1)) * micros


def epoch_micros(timestamp: Column) -> Column:
    """Wall-clock microseconds since 1970-01-01 00:00."""
    return unix_date(timestamp.cast("date")).cast(
        "long"
    ) * MICROS_PER_DAY + micros_of_day(timestamp)


def time_bucket(micros: Column, width: int) -> Column:
    """Return the ``width``-microsecond bucket index, using floor division for pre-1970 times."""
    return call_function("div", micros - pmod(micros, lit(width)), lit(width))


def elapsed_seconds(start: Column, end: Column) -> Column:
    """Return wall-clock seconds from ``start`` to ``end``, truncating fractional seconds."""
    return (end - start).cast("long")
