"""Full refresh: overwrite the six published tables with the star schema of the latest month."""

import logging
from collections.abc import Sequence
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from starmart.errors import NoMonthError, StarmartError
from starmart.files import compute_digest, compute_listing_digest
from starmart.plans.star import prepare_star, drop_period
from starmart.schema import NULL_TOKENS, PERIOD
from starmart.sinks.lease import sole_writer
from starmart.sinks.manifest import Manifest, read_manifest, replacing_with
from starmart.sinks.partitioned import partition_values
from starmart.sinks.warehouse import LoadedTable, LoadListener, Warehouse
from starmart.sources.landing import MonthFiles, find_latest_month, read_months
from starmart.sources.lookup import read_zone_lookup
from starmart.storage import replace_table, temporary_outputs

log = logging.getLogger(__name__)


class MonthBatch(NamedTuple):
    """A monthly period and its raw records."""

    period: str
    records: DataFrame


class Publication(NamedTuple):
    """The result of a run: the currently published month and the tables that the run loaded."""

    period: str
    tables: list[LoadedTable]


def refresh(
    source: str,
    lookup: str,
    target: Warehouse,
    as_of: date,
    *,
    retries: int = 1,
    skip_unchanged: bool = False,
    null_tokens: Sequence[str] = NULL_TOKENS,
    on_loaded: LoadListener | None = None,
) -> Publication:
    """Publish the latest month in the landing directory ``source`` that is not after ``as_of``.

    The month is restaged on every run, so a file overwritten in place is picked up.
    With ``skip_unchanged``, the load is skipped if the trip files and lookup have the same names,
    sizes and modification times as in the last load, as they do on most days of a monthly feed.
    ``null_tokens`` are the strings in the lookup that are read as null.

    Invalid input raises before any table is modified. Any other failure retries the whole job up to
    ``retries`` times, which also repairs a partial publish; the last failure is raised.
    """
    spark = target.spark

    def run_attempt() -> Publication:
        files = find_latest_month(spark, source, as_of)
        version = compute_digest(
            [(compute_listing_digest(spark, [*files.paths, lookup]), *null_tokens)]
        )
        if skip_unchanged and read_manifest(target) == Manifest(files.period, version):
            log.info("The tables already hold these files of %s", files.period)
            return Publication(files.period, [])
        month = stage_month(spark, files, f"{target.work_folder}/staged")
        zones = read_zone_lookup(spark, lookup, null_tokens)
        return publish_month(month, zones, target, version, on_loaded)

    with sole_writer(spark, target.work_folder):
        for _ in range(retries):
            try:
                return run_attempt()
            except StarmartError:
                raise
            except Exception as error:
                log.warning(
                    "The refresh for %s failed and starts again: %s", as_of, error
                )
        return run_attempt()


def get_latest_month(records: DataFrame) -> MonthBatch:
    """Return the latest month and its raw records."""
    period = max(partition_values(records, PERIOD), default=None)
    if period is None:
        raise NoMonthError("There are no trip records")
    return MonthBatch(period, records.where(col(PERIOD) == period))


def stage_month(
    spark: SparkSession, files: MonthFiles, staging_path: str
) -> MonthBatch:
    """Overwrite the raw table at ``staging_path`` with one month of landing files.

    The source is decoded once. If it cannot be read, the previously staged table is preserved.
    """
    log.info("Staging %s", files.period)
    return MonthBatch(
        files.period, replace_table(read_months(spark, [files]), staging_path)
    )


def publish_month(
    month: MonthBatch,
    zones: DataFrame,
    target: Warehouse,
    version: str = "",
    on_loaded: LoadListener | None = None,
) -> Publication:
    """Overwrite the six tables of ``target`` with the star schema of one month.

    The lookup and trips are read, validated and assigned keys before any table is overwritten.
    The month and its ``version`` are recorded in the target's manifest after the last table.
    """
    manifest = Manifest(month.period, version)
    with temporary_outputs(target.spark):
        star = drop_period(prepare_star(month.records, zones))
        with target.next_publication() as warehouse, replacing_with(
            warehouse, manifest
        ):
            return Publication(month.period, warehouse.publish(star, on_loaded))
