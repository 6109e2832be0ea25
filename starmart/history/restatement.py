"""Restate the daily summary for reissued months and report which metrics changed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from starmart.history.reissues import (
    ISSUE,
    as_first_issue,
    find_newer_issues,
    select_issues,
)
from starmart.operators.dedup import keep_first
from starmart.operators.reshape import union_by_name
from starmart.plans.star import empty_trips
from starmart.reports.revenue import with_pickup_zone_names, aggregate_zone_days
from starmart.schema import PERIOD, POSITION
from starmart.sinks.lease import sole_writer
from starmart.sinks.partitioned import PartitionedTable, partition_values
from starmart.storage import materialize

_DATE = "pickup_date"
_SUMMARY_KEY = [_DATE, "pickup_location_id"]


class RestatedSummary:
    """The table ``daily_zone_summary`` in a folder, divided by date.

    Beside it lies each month's share of every cell. A reissue swaps its month's share, and the
    cells of its dates are added up again from all shares, so no other month's trips are read.
    """

    def __init__(self, spark: SparkSession, folder: str, zones: DataFrame):
        self._folder, self._zones = folder, zones
        partials = aggregate_zone_days(
            as_first_issue(empty_trips(spark)), PERIOD, ISSUE
        )
        summary = self._add_up(partials)
        self._shares = PartitionedTable(
            spark, f"{folder}/monthly_shares", partials.schema, [PERIOD]
        )
        self._cells = PartitionedTable(
            spark, f"{folder}/daily_zone_summary", summary.schema, [_DATE]
        )

    def read(self) -> DataFrame:
        """Return the summary, reflecting the latest issue applied for each month."""
        return self._cells.read()

    def apply(self, issues: DataFrame) -> DataFrame:
        """Apply the issues that are newer than the stored ones and return the changed summary rows.

        Only dates with trips in the old or new issue are rewritten. The partial aggregates are
        written last, so an interrupted run can safely be retried. Reapplying an issue is a no-op.
        """
        with sole_writer(self._cells.spark, self._folder):
            newer_issues = find_newer_issues(issues, self._shares)
            trips = keep_first(select_issues(issues, newer_issues), POSITION)
            new_partials = materialize(aggregate_zone_days(trips, PERIOD, ISSUE))
            affected_partials = self._shares.read_partitions(newer_issues).unionByName(
                new_partials
            )
            dates = partition_values(affected_partials, _DATE)
            date_filter = col(_DATE).isin(dates) | (
                col(_DATE).isNull() & (None in dates)
            )

            before = self._shares.read().where(date_filter)
            after = before.where(~col(PERIOD).isin(list(newer_issues))).unionByName(
                new_partials
            )
            changes = materialize(_diff_summaries(before, after))
            if newer_issues:
                self._cells.replace_where(
                    date_filter, self._add_up(after).repartition(_DATE)
                )
                self._shares.replace_partitions(new_partials.repartition(PERIOD))
        return changes

    def _add_up(self, partials: DataFrame) -> DataFrame:
        metrics = partials.drop(PERIOD, ISSUE, *_SUMMARY_KEY).columns
        totals = partials.groupBy(*_SUMMARY_KEY).agg(
            *(F.sum(name).alias(name) for name in metrics)
        )
        return with_pickup_zone_names(totals, self._zones)


def _diff_summaries(before: DataFrame, after: DataFrame) -> DataFrame:
    sides = {"old": before, "new": after}
    combined = union_by_name(
        df.withColumn("side", lit(side)) for side, df in sides.items()
    )
    metrics = {
        f"{side}_{name}": F.sum(
            when(col("side") == side, col(source_column)).otherwise(0)
        )
        for name, source_column in {
            "trips": "trip_count",
            "cents": "total_cents",
        }.items()
        for side in sides
    }
    change_kind = (
        when(col("old_trips") == 0, "inserted")
        .when(col("new_trips") == 0, "deleted")
        .otherwise("updated")
    )
    return (
        combined.groupBy(*_SUMMARY_KEY)
        .agg(*(metric.alias(name) for name, metric in metrics.items()))
        .where("old_trips <> new_trips OR old_cents <> new_cents")
        .select(*_SUMMARY_KEY, change_kind.alias("change_kind"), *metrics)
    )
