"""Ingest inbox deliveries into a raw table and maintain the current trips for each month."""

from collections import defaultdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from starmart.files import compute_digest
from starmart.operators.dedup import keep_first_sifted
from starmart.operators.joins import join_literal_lookup
from starmart.operators.reshape import empty_frame, literal_frame
from starmart.schema import PERIOD, POSITION, RAW_SCHEMA
from starmart.session import enable_concurrent_writers
from starmart.sinks.lease import sole_writer
from starmart.sinks.ledger import MonthLedger
from starmart.sources.trip_files import ORIGIN, inspect_files, union_layouts
from starmart.storage import (
    replace_table,
    materialize,
    temporary_outputs,
    compression_options,
)
from starmart.streaming.arrivals import process_available_batches, read_deliveries
from starmart.streaming.screening import (
    ACCEPTED,
    Delivery,
    DeliveryLog,
    parse_month_from_path,
)

_BATCH = "_batch"


class RawRecordsTable:
    """The conformed records of all accepted deliveries, partitioned by batch and month.

    A delivery is current until a valid one at the same path supersedes it. The table is append-only
    and the delivery log alone determines which rows are current, so partial batches are never read.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.log = DeliveryLog(spark, folder)
        self._spark, self._folder = spark, folder

    def take_in(self, inbox: str) -> None:
        """Validate and store the deliveries added or modified since the last run."""

        def write_batch(batch_df: DataFrame, batch_id: int) -> None:
            enable_concurrent_writers(batch_df.sparkSession)
            tagged_df = batch_df.withColumn(_BATCH, lit(batch_id))
            materialize(
                tagged_df,
                self._batch_folder(batch_id),
                PERIOD,
                **compression_options(self._spark),
            )

        process_available_batches(
            read_deliveries(self._spark, inbox, self._folder), self._folder, write_batch
        )

    def months(self) -> dict[str, list[Delivery]]:
        """Return the current deliveries for each month, ordered by path."""
        latest_by_path = {
            entry.path: entry
            for entry in self.log.entries()
            if entry.status == ACCEPTED
        }
        deliveries_by_month = defaultdict(list)
        for path in sorted(latest_by_path):
            for period in latest_by_path[path].periods:
                deliveries_by_month[period].append(latest_by_path[path])
        return dict(deliveries_by_month)

    def read_month(self, period: str, deliveries: list[Delivery]) -> DataFrame:
        """Read a month's raw records.

        Parts that follow the publisher's naming convention get consecutive positions in name order.
        """
        folders = {
            f"{self._batch_folder(delivery.batch)}/{PERIOD}={period}"
            for delivery in deliveries
        }
        paths_by_schema = defaultdict(list)
        for files in inspect_files(self._spark, sorted(folders)).values():
            for file in files:
                paths_by_schema[file.schema].append(file.path)
        if not paths_by_schema:
            return empty_frame(self._spark, RAW_SCHEMA)
        raw_df = union_layouts(
            [
                self._spark.read.schema(schema)
                .parquet(*paths)
                .withColumn(PERIOD, lit(period))
                for schema, paths in paths_by_schema.items()
            ]
        )
        # A path overwritten without this month leaves stale rows here; batch -1 filters them out.
        batch_and_offset_by_path = {
            entry.path: (-1, 0)
            for entry in self.log.entries()
            if period in entry.periods
        }
        row_offset = 0
        for delivery in deliveries:
            has_month_in_path = parse_month_from_path(delivery.path) is not None
            batch_and_offset_by_path[delivery.path] = (
                delivery.batch,
                row_offset * has_month_in_path,
            )
            row_offset += delivery.rows * has_month_in_path
        lookup_rows = [
            (path, *values) for path, values in batch_and_offset_by_path.items()
        ]
        return (
            join_literal_lookup(
                raw_df,
                lookup_rows,
                f"{ORIGIN} STRING, _current INT, _rows_before BIGINT",
            )
            .where(col(_BATCH) == col("_current"))
            .withColumn(POSITION, col("_rows_before") + col(POSITION))
            .drop(ORIGIN, _BATCH, "_current", "_rows_before")
        )

    def _batch_folder(self, batch_id: int) -> str:
        return f"{self._folder}/batch-{batch_id}"


def fingerprint_deliveries(deliveries: list[Delivery]) -> str:
    """Return a short digest that changes whenever a month's deliveries change."""
    return compute_digest((delivery.path, delivery.batch) for delivery in deliveries)


class ScreenedTrips:
    """Each month's conformed, deduplicated trips in ``<folder>/trips``, with any extra columns."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark, self._folder = spark, folder
        self._arrived = RawRecordsTable(spark, f"{folder}/_starmart/arrived")
        self._ledger = MonthLedger(spark, folder)

    def take_in(self, inbox: str) -> None:
        """Validate pending files and rebuild each month affected by the accepted ones."""
        with sole_writer(self._spark, self._folder):
            self._arrived.take_in(inbox)
            stored_versions = self._ledger.versions()
            for period, deliveries in self._arrived.months().items():
                if stored_versions.get(period) != fingerprint_deliveries(deliveries):
                    trips_df = self._replace_month(period, deliveries)
                    self._ledger.record(
                        period, trips_df.count(), fingerprint_deliveries(deliveries)
                    )

    def read_month(self, period: str) -> DataFrame:
        """Read the stored trips for one month."""
        return self._spark.read.parquet(self._month_folder(period))

    def report(self) -> DataFrame:
        """Return one row per delivery and month, with deliveries numbered from 1 in arrival order.

        Accepted deliveries are ``current`` or ``superseded``. Current deliveries include the
        month's stored trip count, and rejected ones include a ``reason``.
        """
        current_deliveries = self._arrived.months()
        trip_counts = self._ledger.entries()
        rows = []
        for delivery_no, delivery in enumerate(self._arrived.log.entries(), start=1):
            for period in delivery.periods or [None]:
                status, trip_count = delivery.status, 0
                if delivery in current_deliveries.get(period, ()):
                    status = "current"
                    trip_count = trip_counts.get(period, 0)
                elif status == ACCEPTED:
                    status = "superseded"
                rows.append(
                    (
                        delivery_no,
                        period,
                        status,
                        delivery.rows,
                        trip_count,
                        delivery.path,
                        delivery.reason,
                    )
                )
        return literal_frame(
            self._spark,
            rows,
            f"delivery_no INT, {PERIOD} STRING, status STRING, row_count BIGINT, trip_count BIGINT,"
            " path STRING, reason STRING",
        )

    def _replace_month(self, period: str, deliveries: list[Delivery]) -> DataFrame:
        with temporary_outputs(self._spark):
            trips_df = keep_first_sifted(
                self._arrived.read_month(period, deliveries), POSITION
            )
            options = compression_options(self._spark)
            return replace_table(
                trips_df.drop(PERIOD), self._month_folder(period), **options
            )

    def _month_folder(self, period: str) -> str:
        return f"{self._folder}/trips/{period}"
