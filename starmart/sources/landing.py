"""Read monthly Parquet files from the landing folder, where they keep the publisher's names.

A month is one file ``yellow_tripdata_YYYY-MM.parquet``, several files with a suffix such as
``yellow_tripdata_YYYY-MM_001.parquet``, or a folder of that name containing part files.
"""

import re
from collections.abc import Iterable
from datetime import date
from itertools import chain
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from starmart.errors import NoMonthError, UnreadableFileError
from starmart.files import list_folder
from starmart.functions.periods import (
    FILE_PREFIX,
    FILE_SUFFIX,
    PERIOD_FORM,
    is_calendar_month,
    period_of_date,
)
from starmart.sources.conform import require_convertible
from starmart.sources.trip_files import (
    ORIGIN,
    FileSet,
    inspect_files,
    read_layouts,
    require_trip_columns,
    union_layouts,
)

_MONTH_ENTRY_PATTERN = re.compile(
    rf"{FILE_PREFIX}({PERIOD_FORM})(?:(?:[-_.].+)?{re.escape(FILE_SUFFIX)})?"
)


class MonthFiles(NamedTuple):
    """A month and the paths of its files or folders."""

    period: str
    paths: list[str]


def month_of_name(name: str) -> str | None:
    """Extract the month from a file or folder name; None if it is not in the publisher's format."""
    match = _MONTH_ENTRY_PATTERN.fullmatch(name)
    return match and match[1]


def list_months(spark: SparkSession, folder: str) -> dict[str, MonthFiles]:
    """Group a landing folder's entries by month, ignoring those with unrecognized names."""
    months: dict[str, MonthFiles] = {}
    for entry in list_folder(spark, folder):
        if (period := month_of_name(entry.name)) and is_calendar_month(period):
            months.setdefault(period, MonthFiles(period, [])).paths.append(entry.path)
    return months


def latest_month(months: Iterable[str], as_of: date) -> str:
    """Return the latest month up to and including the month of ``as_of``."""
    latest = max(
        (month for month in months if month <= period_of_date(as_of)), default=None
    )
    if latest is None:
        raise NoMonthError(
            f"There is no trip file for {period_of_date(as_of)} or an earlier month"
        )
    return latest


def find_latest_month(spark: SparkSession, folder: str, as_of: date) -> MonthFiles:
    """Return the landing files of the latest month up to and including the month of ``as_of``."""
    months = list_months(spark, folder)
    return months[latest_month(months, as_of)]


def read_months(spark: SparkSession, months: Iterable[MonthFiles]) -> DataFrame:
    """Read months as raw records, numbered from 0 within each month by file name and row index.

    Schemas may differ, even within a month. A missing column or an inconvertible value raises here,
    before the caller has overwritten anything. This validation reads only the footers and the
    columns whose types differ from the current schema.
    """
    months = list(months)
    if not months:
        raise NoMonthError("There is no trip file to read")
    files_by_path = inspect_files(
        spark, chain.from_iterable(month.paths for month in months)
    )
    file_sets = []
    for period, paths in months:
        files = sorted(
            chain.from_iterable(map(files_by_path.get, paths)), key=lambda f: f.path
        )
        if not files:
            raise UnreadableFileError(f"There is no data file in {', '.join(paths)}")
        require_trip_columns(files)
        file_sets.append(FileSet(period, period, files))
    layout_dfs = read_layouts(spark, file_sets)
    return union_layouts([require_convertible(df.drop(ORIGIN)) for df in layout_dfs])


def read_landing(spark: SparkSession, folder: str) -> DataFrame:
    """Read every month in a landing folder as raw records."""
    return read_months(spark, list_months(spark, folder).values())
