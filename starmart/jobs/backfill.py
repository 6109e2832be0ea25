"""Backfill an archive that holds the star schema of every month."""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import batched

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from starmart.errors import BadSourceError
from starmart.files import compute_listing_digest
from starmart.operators.dedup import keep_first_sifted
from starmart.plans.star import FACT_TABLE, StarSchema, empty_star, prepare_star
from starmart.schema import PERIOD
from starmart.session import enable_concurrent_writers
from starmart.sinks.lease import sole_writer
from starmart.sinks.ledger import MonthLedger
from starmart.sinks.partitioned import (
    PartitionedTable,
    aggregate_by_partition,
    partition_values,
)
from starmart.sources.landing import MonthFiles, list_months, read_months
from starmart.storage import temporary_outputs, compression_options

log = logging.getLogger(__name__)

MONTHS_PER_BATCH = 12


class StarArchive:
    """The six star schema tables in ``<folder>/<name>``, each partitioned by month.

    A month is finished once it is written to all six tables. Reads return only finished months.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self._ledger = MonthLedger(spark, folder)

    def finished_months(self) -> list[str]:
        """Return the fully written months in ascending order."""
        return sorted(self._ledger.entries())

    def versions(self) -> dict[str, str]:
        """Return the version of the source files that each finished month was built from."""
        return self._ledger.versions()

    def read(self) -> StarSchema:
        """Return the six tables, each with ``source_period`` as its first column."""
        is_finished = col(PERIOD).isin(self.finished_months())
        return {
            name: table.read().where(is_finished)
            for name, table in self._tables.items()
        }

    def put_months(self, versions: Mapping[str, str], star: StarSchema) -> None:
        """Overwrite the partitions of the months in ``versions`` with a prepared star schema."""
        for period in self._ledger.entries().keys() & versions.keys():
            self._ledger.reopen(period)
        enable_concurrent_writers(self.spark)
        for name, df in star.items():
            self._tables[name].replace_where(col(PERIOD).isin(*versions), df)
        trip_counts = aggregate_by_partition(star[FACT_TABLE], PERIOD, count("*"))
        for period, version in versions.items():
            self._ledger.record(period, trip_counts.get(period, 0), version)
            log.info("Finished %s: %d trips", period, trip_counts.get(period, 0))

    @cached_property
    def _tables(self) -> dict[str, PartitionedTable]:
        spark = self.spark
        options = compression_options(self.spark)
        return {
            name: PartitionedTable(
                spark, f"{self.folder}/{name}", table.schema, [PERIOD], options
            )
            for name, table in empty_star(spark).items()
        }


def backfill(
    source: DataFrame | str,
    zones: DataFrame,
    target: StarArchive,
    first: str | None = None,
    last: str | None = None,
    *,
    redo: bool = False,
    months_per_step: int = MONTHS_PER_BATCH,
) -> list[str]:
    """Backfill ``target`` from month ``first`` through ``last`` and return the months built.

    ``source`` is a DataFrame of raw records or the path of a landing directory. Builds missing
    months and those whose landing files have changed; ``redo`` rebuilds the whole range. Months are
    processed oldest first in batches of ``months_per_step``, so a failure loses at most one batch.
    """
    reader = (
        _DataFrameSource(source)
        if isinstance(source, DataFrame)
        else _LandingSource(target.spark, source)
    )
    requested = [
        month
        for month in reader.months()
        if (first or month) <= month <= (last or month)
    ]
    with sole_writer(target.spark, target.folder):
        incoming = reader.versions(requested)
        stored = {} if redo else target.versions()
        unchanged = {
            month for month in stored if incoming.get(month) in ("", stored[month])
        }
        pending = [month for month in requested if month not in unchanged]
        for months in batched(pending, months_per_step):
            versions = {month: incoming[month] for month in months}
            with temporary_outputs(target.spark):
                star = reader.star(months, zones)
                if reader.versions(months) != versions:
                    raise BadSourceError(
                        "Files were rewritten while they were read; run again"
                    )
                target.put_months(versions, star)
    return pending


@dataclass(frozen=True)
class _LandingSource:
    """A landing directory source that versions each month by a digest of its file listing."""

    spark: SparkSession
    folder: str

    def months(self) -> list[str]:
        return sorted(list_months(self.spark, self.folder))

    def versions(self, months: Sequence[str]) -> dict[str, str]:
        return {
            month: compute_listing_digest(self.spark, paths)
            for month, paths in self._files(months)
        }

    def star(self, months: Sequence[str], zones: DataFrame) -> StarSchema:
        """Build the star schema. Multiple scans are safe because versions reveal file changes."""
        return prepare_star(
            read_months(self.spark, self._files(months)), zones, keep_first_sifted
        )

    def _files(self, months: Sequence[str]) -> list[MonthFiles]:
        listing = list_months(self.spark, self.folder).values()
        return [files for files in listing if files.period in months]


@dataclass(frozen=True)
class _DataFrameSource:
    """An unversioned source of raw records, for which changes cannot be detected."""

    records: DataFrame

    def months(self) -> list[str]:
        return partition_values(self.records, PERIOD)

    def versions(self, months: Sequence[str]) -> dict[str, str]:
        return dict.fromkeys(months, "")

    def star(self, months: Sequence[str], zones: DataFrame) -> StarSchema:
        return prepare_star(self.records.where(col(PERIOD).isin(*months)), zones)
