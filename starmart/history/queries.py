"""History queries over a data directory. ``target`` defaults to a new shared directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col

from starmart.history.appended import FactHistory
from starmart.history.by_time import TripsByDay, write_hourly_star
from starmart.history.locations import (
    LocationDimension,
    join_zones_as_of_pickup,
    update_versions,
)
from starmart.history.reissues import IssueHistory, as_first_issue, compare_issues
from starmart.history.restatement import RestatedSummary
from starmart.schema import PERIOD, PICKUP
from starmart.sinks.partitioned import partition_values
from starmart.sources.tables import (
    read_records,
    read_table,
    read_trips,
    read_zone_revisions,
    read_zones,
)
from starmart.storage import new_folder


def append_new_months(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Incrementally load a fact history whose surrogate keys continue across loads.

    Simulates an incremental feed with three batches: the older half of the months, the newer half,
    and a replay of the latest month, as happens on any day without a new file.
    """
    records = read_records(spark, data_dir)
    history = FactHistory(spark, target or new_folder(spark, "history"))
    months = partition_values(records, PERIOD)
    midpoint = len(months) // 2
    for batch_months in (months[:midpoint], months[midpoint:], months[-1:]):
        history.append(records.where(col(PERIOD).isin(batch_months)))
    return history.read().select(
        "trip_key", PERIOD, "trip_id", PICKUP, "pickup_location_id", "total_amount"
    )


def merge_reissued_months(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Load the facts of each month's first issue, then overwrite the reissued months."""
    history = IssueHistory(spark, target or new_folder(spark, "issues"))
    history.merge(as_first_issue(read_records(spark, data_dir)))
    history.merge(read_table(spark, data_dir, "reissued_trips"))
    return history.read()


def reissue_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map the old trip ids of each reissued month to the new ones."""
    reissues = read_table(spark, data_dir, "reissued_trips")
    return compare_issues(read_records(spark, data_dir), reissues)


def restate_reported_days(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Apply reissued months to the stored daily summary and return the metrics that changed."""
    folder = target or new_folder(spark, "restated")
    summary = RestatedSummary(spark, folder, read_zones(spark, data_dir))
    summary.apply(as_first_issue(read_records(spark, data_dir)))
    return summary.apply(read_table(spark, data_dir, "reissued_trips"))


def location_dim_upsert(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Upsert the shared location dimension with corrections and placeholders for unknown ids."""
    dimension = LocationDimension(spark, target or new_folder(spark, "locations"))
    dimension.add_listed(read_zones(spark, data_dir))
    for batch in _split_by_entry_order(read_zone_revisions(spark, data_dir)):
        dimension.apply_revisions(batch)
    dimension.add_observed(read_records(spark, data_dir))
    return dimension.read()


def location_dim_history(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Build the SCD Type 2 zone history: every version of each zone with its validity period."""
    zones = read_zones(spark, data_dir)
    folder = target or new_folder(spark, "versions")
    earlier, later = _split_by_entry_order(read_zone_revisions(spark, data_dir))
    update_versions(zones, earlier, folder)
    return update_versions(zones, later, folder)


def trips_zone_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each trip with its borough and zone name as of the pickup time."""
    zones = read_zones(spark, data_dir)
    revisions = read_zone_revisions(spark, data_dir)
    return join_zones_as_of_pickup(read_trips(spark, data_dir), zones, revisions)


def shared_hour_dim(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write the facts and one hour dimension shared by pickups and dropoffs across all months."""
    return write_hourly_star(
        read_records(spark, data_dir), target or new_folder(spark, "hourly")
    )


def facts_by_pickup_day(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Load trips into pickup date partitions one month at a time, and summarize each stored day."""
    records = read_records(spark, data_dir)
    trips_by_day = TripsByDay(spark, target or new_folder(spark, "days"))
    for period in partition_values(records, PERIOD):
        trips_by_day.load(records.where(col(PERIOD) == period))
    return trips_by_day.summary()


def _split_by_entry_order(revisions: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split revisions into an earlier and a later batch at the mean ``revision_id``."""
    is_earlier = col("revision_id") <= revisions.agg(avg("revision_id")).first()[0]
    return revisions.where(is_earlier), revisions.where(~is_earlier)
