"""Helpers for YYYY-MM periods and monthly file names."""

import re
from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import add_months, concat, lit, month, substring, year

PERIOD_PATTERN = r"[0-9]{4}-(?:0[1-9]|1[0-2])"
# Checks the format only, since a feed may label records with an invalid calendar month.
PERIOD_FORM = r"[0-9]{4}-[0-9]{2}"

# A monthly file is named FILE_PREFIX + YYYY-MM + FILE_SUFFIX.
FILE_PREFIX = "yellow_tripdata_"
FILE_SUFFIX = ".parquet"


def is_calendar_month(period: str) -> bool:
    """Return whether a string is a valid YYYY-MM calendar month."""
    return re.fullmatch(PERIOD_PATTERN, period) is not None


def period_of_date(day: date) -> str:
    """Return the YYYY-MM period of a Python date."""
    return day.isoformat()[:7]


def period_of(timestamp: Column) -> Column:
    """Return the YYYY-MM period of a date or wall-clock timestamp column."""
    return substring(timestamp.cast("date").cast("string"), 1, 7)


def period_start(period: Column) -> Column:
    """Return the first day of a period."""
    return concat(period, lit("-01")).try_cast("date")


def previous_period(period: Column) -> Column:
    """Return the previous calendar month, handling year boundaries."""
    return period_of(add_months(period_start(period), -1))


def months_apart(start: Column, end: Column) -> Column:
    """Return the number of calendar months from ``start`` to ``end``, ignoring the day."""
    return (year(end) - year(start)) * 12 + month(end) - month(start)


def file_name(period: Column) -> Column:
    """Return the source file name for a period."""
    return concat(lit(FILE_PREFIX), period, lit(FILE_SUFFIX))
