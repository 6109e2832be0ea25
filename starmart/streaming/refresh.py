"""Warehouse refresh for push-based feeds: publish whenever the latest month has changed."""

import logging

from pyspark.sql import DataFrame

from starmart.functions.periods import is_calendar_month
from starmart.jobs.refresh import MonthBatch, Publication, publish_month
from starmart.sinks.lease import sole_writer
from starmart.sinks.manifest import Manifest, read_manifest
from starmart.sinks.warehouse import LoadListener, Warehouse
from starmart.streaming.intake import RawRecordsTable, fingerprint_deliveries

log = logging.getLogger(__name__)


def get_raw_records_table(target: Warehouse) -> RawRecordsTable:
    """Return the target warehouse's raw table, which includes its delivery log."""
    return RawRecordsTable(target.spark, f"{target.work_folder}/deliveries")


def refresh_from_arrivals(
    inbox: str,
    zones: DataFrame,
    target: Warehouse,
    on_loaded: LoadListener | None = None,
) -> Publication | None:
    """Ingest all pending files, then publish the latest month from all of its records so far.

    Valid files are appended to a raw table exactly once, overwritten files supersede their previous
    versions, and invalid files are logged and skipped. Trip IDs depend on the whole month, so the
    star schema is built from the raw table rather than in the stream. If the target is already up
    to date (e.g. only late data for an older month arrived), return None without reading the month.
    """
    raw_table = get_raw_records_table(target)
    with sole_writer(target.spark, target.work_folder):
        raw_table.take_in(inbox)
        deliveries_by_month = raw_table.months()
        period = max(filter(is_calendar_month, deliveries_by_month), default=None)
        if period is None:
            log.info("No trips have arrived yet")
            return None
        version = fingerprint_deliveries(deliveries_by_month[period])
        if read_manifest(target) == Manifest(period, version):
            log.info("The tables already hold all that has arrived of %s", period)
            return None
        month_batch = MonthBatch(
            period, raw_table.read_month(period, deliveries_by_month[period])
        )
        return publish_month(month_batch, zones, target, version, on_loaded)
