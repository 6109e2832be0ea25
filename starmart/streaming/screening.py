"""Validate the schema and values of each incoming file, and log the results."""

import json
import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_set,
    lit,
    sort_array,
    substring,
    when,
)

from starmart.errors import BadSourceError, MissingColumnError, UnreadableFileError
from starmart.files import list_folder, read_text, write_text
from starmart.functions.periods import PERIOD_FORM
from starmart.operators.reshape import empty_frame, union_by_name
from starmart.schema import PERIOD, POSITION, RAW_SCHEMA
from starmart.sources.conform import convert_records, first_conversion_error
from starmart.sources.landing import month_of_name
from starmart.sources.trip_files import (
    ORIGIN,
    FileSet,
    inspect_files,
    read_layouts,
    require_trip_columns,
    union_layouts,
)

log = logging.getLogger(__name__)

ACCEPTED = "accepted"

_STATUS_BY_ERROR = {
    UnreadableFileError: "unreadable",
    MissingColumnError: "missing_column",
}
_SPARK_EXCEPTIONS = (Py4JJavaError, PySparkException)
_READ_ERROR_CLASS = "FAILED_READ_FILE"
_MAX_REASON_LENGTH = 200


class Delivery(NamedTuple):
    """One received version of a file or monthly directory.

    ``status`` is accepted, unreadable, missing_column, unknown_month or bad_value. ``periods``
    lists the months it is known to contain.
    """

    path: str
    batch: int
    periods: list[str]
    rows: int
    status: str = ACCEPTED
    reason: str | None = None


@dataclass(frozen=True)
class DeliveryLog:
    """A log of delivery validation results, stored as one small file per completed micro-batch."""

    spark: SparkSession
    folder: str

    def entries(self) -> list[Delivery]:
        """Return all deliveries in arrival order."""
        log_files = list_folder(self.spark, f"{self.folder}/_stream/deliveries")
        batches = (
            json.loads(read_text(self.spark, file.path) or "[]") for file in log_files
        )
        return [Delivery(**fields) for batch in batches for fields in batch]

    def record(self, batch_id: int, deliveries: Sequence[Delivery]) -> None:
        """Log a batch after its data is stored. A replay rewrites the same log file."""
        payload = json.dumps([delivery._asdict() for delivery in deliveries])
        write_text(
            self.spark, f"{self.folder}/_stream/deliveries/{batch_id:010}.json", payload
        )


def parse_month_from_path(path: str) -> str | None:
    """Parse the month from a file or ancestor directory name in the publisher's format."""
    return next(filter(None, map(month_of_name, reversed(path.split("/")))), None)


class DeliveryValidator:
    """Validates one batch of deliveries.

    A delivery must either follow the publisher's naming convention for a month or part of one, or
    have ``source_period`` and ``source_pos`` columns, in which case it may hold rows of any months.
    """

    def __init__(self, spark: SparkSession, paths: Sequence[str], batch_id: int):
        self._spark = spark
        self._accepted: dict[str, FileSet] = {}
        self._verdicts: dict[str, Delivery] = {}
        for path, files in inspect_files(spark, paths).items():
            period = parse_month_from_path(path)
            row_count = sum(file.footer.rows for file in files if file.footer)
            self._accepted[path] = FileSet(path, period, files)
            self._verdicts[path] = Delivery(
                path, batch_id, [period] if period else [], row_count
            )
            self._check_columns(self._accepted[path])
        self.despite_damage(self._check_values)

    def deliveries(self) -> list[Delivery]:
        """Return the validation results in input path order."""
        return list(self._verdicts.values())

    def records(self) -> DataFrame:
        """Return the conformed records of the accepted deliveries, with an ``_origin`` column."""
        dfs = read_layouts(self._spark, self._accepted.values())
        if not dfs:
            return empty_frame(self._spark, RAW_SCHEMA).withColumn(ORIGIN, lit(""))
        return union_layouts([convert_records(df) for df in dfs])

    def despite_damage(self, read_fn: Callable[[], object]) -> None:
        """Call ``read_fn``. On a file read error, reject the corrupt deliveries and retry once.

        Corrupt pages are rare in files with a valid footer, so the full scan runs only on failure.
        """
        try:
            read_fn()
        except _SPARK_EXCEPTIONS as error:
            if _READ_ERROR_CLASS not in str(error):
                raise
            for delivery in list(filter(self._is_damaged, self._accepted.values())):
                self._reject(
                    delivery.origin, "unreadable", "Some of its pages cannot be read"
                )
            read_fn()

    def _is_damaged(self, delivery: FileSet) -> bool:
        try:
            for df in read_layouts(self._spark, [delivery]):
                df.write.format("noop").mode("append").save()
        except _SPARK_EXCEPTIONS as error:
            if _READ_ERROR_CLASS not in str(error):
                raise
            return True
        return False

    def _check_columns(self, delivery: FileSet) -> None:
        path = delivery.origin
        schemas = {file.schema for file in delivery.files}
        try:
            if not delivery.files:
                raise UnreadableFileError(f"{path} is gone")
            require_trip_columns(delivery.files)
        except BadSourceError as error:
            self._reject(
                path, _STATUS_BY_ERROR.get(type(error), "bad_value"), str(error)
            )
        else:
            if not (
                delivery.period
                or all({PERIOD, POSITION} <= set(s.names) for s in schemas)
            ):
                self._reject(
                    path,
                    "unknown_month",
                    "Neither its name nor its columns give a month",
                )

    def _check_values(self) -> None:
        """Validate periods, positions and type conversions in a single pass over the batch."""
        is_valid_period = col(PERIOD).rlike(rf"\A{PERIOD_FORM}\z")
        metadata_error = when(
            is_valid_period & col(POSITION).isNotNull(), None
        ).otherwise(f"A record has no valid {PERIOD} or {POSITION}")

        def validate_records(df: DataFrame) -> DataFrame:
            error = coalesce(
                metadata_error, array_join(first_conversion_error(df), " = ")
            )
            return df.select(
                ORIGIN,
                when(is_valid_period, col(PERIOD)).alias(PERIOD),
                substring(error, 1, _MAX_REASON_LENGTH).alias("offence"),
            )

        if not self._accepted:
            return
        results_df = (
            union_by_name(
                map(
                    validate_records, read_layouts(self._spark, self._accepted.values())
                )
            )
            .distinct()
            .groupBy(ORIGIN)
            .agg(sort_array(collect_set(PERIOD)), F.min("offence"))
        )
        for path, periods, error in results_df.collect():
            self._verdicts[path] = self._verdicts[path]._replace(periods=periods)
            if error:
                self._reject(path, "bad_value", error)

    def _reject(self, path: str, status: str, reason: str) -> None:
        log.warning("Set %s aside: %s", path, reason)
        del self._accepted[path]
        self._verdicts[path] = self._verdicts[path]._replace(
            status=status, reason=reason
        )
