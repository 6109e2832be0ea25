"""Data quality queries over a data directory. ``target`` defaults to a new shared folder."""

from pyspark.sql import DataFrame, SparkSession

from starmart.jobs.backfill import StarArchive, backfill
from starmart.quality import charges, duplicates, profile
from starmart.quality.near_duplicates import cluster_near_duplicates
from starmart.quality.quarantine import screen_trips
from starmart.quality.reconciliation import reconcile, require_reconciled
from starmart.schema import PERIOD, POSITION
from starmart.sources.tables import read_records, read_trips, read_zones
from starmart.storage import new_folder


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return missing count, distinct count, min and max for each column of each monthly file."""
    return profile.profile_columns(read_records(spark, data_dir))


def unlabelled_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return codes and location ids with no label or lookup row, with affected trip counts."""
    return profile.find_unlabelled_keys(
        read_trips(spark, data_dir), read_zones(spark, data_dir)
    )


def month_key_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure month-over-month drift in the distribution of codes and locations."""
    return profile.measure_key_drift(read_trips(spark, data_dir))


def trip_quarantine(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write clean and quarantined trips to separate partitions and return quarantine reasons."""
    trips = read_trips(spark, data_dir)
    zones = read_zones(spark, data_dir)
    screened = screen_trips(trips, zones, target or new_folder(spark, "screened"))
    return screened.quarantined.select(PERIOD, POSITION, "reasons")


def load_reconciliation(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Archive all months, then check that raw counts and totals equal facts plus dropped rows."""
    records = read_records(spark, data_dir)
    archive = StarArchive(spark, target or new_folder(spark, "archive"))
    backfill(records, read_zones(spark, data_dir), archive)
    return require_reconciled(reconcile(records, archive.read())).drop("repeated_keys")


def dedup_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each raw record to its fact row and flag whether deduplication kept it."""
    return duplicates.trace_record_lineage(read_records(spark, data_dir))


def cross_month_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return records republished in a later monthly file."""
    return duplicates.find_republished_records(read_records(spark, data_dir))


def near_duplicate_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster records that describe the same ride with slightly different times or amounts."""
    return cluster_near_duplicates(read_records(spark, data_dir))


def fare_total_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize differences between billed totals and itemized charges, by month and vendor."""
    return charges.find_total_mismatches(read_records(spark, data_dir))


def reversal_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair each trip that has a negative total with the charge it reverses."""
    return charges.match_reversals(read_records(spark, data_dir))


def route_fare_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trips whose fare is an outlier for their route."""
    return charges.find_fare_outliers(read_records(spark, data_dir))
