"""Load records with a legacy schema, either rejecting bad months or quarantining bad records."""

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, first, struct, when

from starmart.jobs.backfill import StarArchive, backfill
from starmart.schema import PERIOD
from starmart.sinks.partitioned import aggregate_by_partition
from starmart.sources.conform import (
    BAD_COLUMNS,
    ORIGINAL,
    convert_and_flag,
    convert_records,
    find_bad_months,
)
from starmart.storage import replace_table

log = logging.getLogger(__name__)


class SplitRecords(NamedTuple):
    """The stored result of a schema conversion.

    ``good`` holds the fully converted records, and ``quarantined`` the rest in their original form,
    with their ``bad_columns``. ``converted`` holds all records, with invalid values set to null.
    """

    good: DataFrame
    quarantined: DataFrame
    converted: DataFrame


def load_convertible_months(
    records: DataFrame, zones: DataFrame, target: StarArchive
) -> DataFrame:
    """Load every month without conversion errors into ``target`` and report the rejected months.

    All months are validated before any is written. The report lists each rejected month with its
    first invalid column and value. It is logged, returned, and saved as ``rejected_months`` in the
    target.
    """
    report = replace_table(find_bad_months(records), f"{target.folder}/rejected_months")
    rejected = aggregate_by_partition(
        report, PERIOD, first(struct("column_name", "bad_value"))
    )
    for period, (column, value) in rejected.items():
        log.warning("Rejected %s: %s holds %r", period, column, value)
    backfill(
        convert_records(records.where(~col(PERIOD).isin(list(rejected)))), zones, target
    )
    return report


def split_convertible_records(records: DataFrame, folder: str) -> SplitRecords:
    """Overwrite ``<folder>/conformed_trips``, partitioned into good and quarantined records.

    One pass writes both, so each value is parsed once and each record is in exactly one partition.
    """
    status = when(col(BAD_COLUMNS).isNull(), "good").otherwise("quarantined")
    flagged = convert_and_flag(records).withColumn("status", status)
    stored = replace_table(flagged, f"{folder}/conformed_trips", partition_by="status")
    is_good = col("status") == "good"
    return SplitRecords(
        good=stored.where(is_good).drop("status", ORIGINAL, BAD_COLUMNS),
        quarantined=stored.where(~is_good).select(f"{ORIGINAL}.*", BAD_COLUMNS),
        converted=stored.drop("status", ORIGINAL),
    )
