"""Merge and compare reissued months, which the publisher replaced with a later issue."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from starmart.operators.dedup import merge_copies
from starmart.operators.reshape import explode_variants
from starmart.operators.running import number_rows
from starmart.plans.star import fact_columns, empty_trips, assign_trip_ids
from starmart.schema import PERIOD, POSITION
from starmart.sinks.lease import sole_writer
from starmart.sinks.partitioned import PartitionedTable, aggregate_by_partition
from starmart.storage import materialize

ISSUE = "issue_no"


def as_first_issue(records: DataFrame) -> DataFrame:
    """Mark records as issue 1 of their months."""
    return records.withColumn(ISSUE, lit(1))


def get_latest_issues(issues: DataFrame) -> dict[str, int]:
    """Return the highest issue number for each month."""
    return aggregate_by_partition(issues, PERIOD, F.max(ISSUE))


def find_newer_issues(issues: DataFrame, table: PartitionedTable) -> dict[str, int]:
    """Return the latest issue number for each month partition missing or outdated in ``table``."""
    incoming = get_latest_issues(issues)
    stored = get_latest_issues(table.read_partitions(incoming))
    return {
        month: issue_no
        for month, issue_no in incoming.items()
        if month not in stored or issue_no > stored[month]
    }


def select_issues(issues: DataFrame, issue_by_month: Mapping[str, int]) -> DataFrame:
    """Filter to the given issue of each month, using a predicate that can be pushed down."""
    predicate = lit(False)
    for issue_no in set(issue_by_month.values()):
        months = [
            month for month in issue_by_month if issue_by_month[month] == issue_no
        ]
        predicate |= (col(ISSUE) == issue_no) & col(PERIOD).isin(months)
    return issues.where(predicate)


class IssueHistory:
    """A fact table partitioned by month, holding the latest issue received for each month."""

    def __init__(self, spark: SparkSession, folder: str):
        schema = _build_issue_facts(as_first_issue(empty_trips(spark))).schema
        self._table = PartitionedTable(spark, folder, schema, [PERIOD])

    def read(self) -> DataFrame:
        """Return the stored facts, with the ``issue_no`` that each month came from."""
        return self._table.read()

    def merge(self, issues: DataFrame) -> list[str]:
        """Overwrite or add each month for which ``issues`` has a newer issue; return those months.

        Stale, replayed and superseded issues are dropped before any record is shuffled.
        """
        with sole_writer(self._table.spark, self._table.path):
            newer_issues = find_newer_issues(issues, self._table)
            if newer_issues:
                trips = assign_trip_ids(select_issues(issues, newer_issues))
                self._table.replace_partitions(_build_issue_facts(trips))
        return list(newer_issues)


def compare_issues(first_issues: DataFrame, reissues: DataFrame) -> DataFrame:
    """Map the trip ids of each reissued month's first issue to those of its latest issue.

    ``change_kind`` is ``removed``, ``added``, ``same`` or ``renumbered``; a corrected record shows
    as one removal and one addition. Both issues are deduplicated and matched in a single shuffle of
    full records, then pruned to positions and totals before row numbering.
    """
    latest_issues = get_latest_issues(reissues)
    old = first_issues.where(col(PERIOD).isin(list(latest_issues)))
    new = select_issues(reissues, latest_issues)
    combined = old.withColumnRenamed(POSITION, "old").unionByName(
        new.withColumnRenamed(POSITION, "new"), allowMissingColumns=True
    )
    sides = ("old", "new")
    content_columns = combined.drop(ISSUE, *sides).columns
    deduplicated = merge_copies(
        combined, content_columns, {side: F.min(side) for side in sides}
    )
    matched = materialize(deduplicated.select(PERIOD, *sides, "total_amount"))
    positions = matched.select(
        "*",
        explode_variants(*({"side": lit(side), POSITION: col(side)} for side in sides)),
    ).where(col(POSITION).isNotNull())
    trip_ids = (
        number_rows(positions, [PERIOD, "side"], [POSITION], "trip_id")
        .groupBy(*matched.columns)
        .agg(
            *(
                F.max(when(col("side") == side, col("trip_id"))).alias(
                    f"{side}_trip_id"
                )
                for side in sides
            )
        )
    )
    old_id = col("old_trip_id")
    new_id = col("new_trip_id")
    change_kind = (
        when(new_id.isNull(), "removed")
        .when(old_id.isNull(), "added")
        .when(old_id == new_id, "same")
        .otherwise("renumbered")
    )
    return trip_ids.select(
        PERIOD, old_id, new_id, change_kind.alias("change_kind"), "total_amount"
    )


def _build_issue_facts(trips: DataFrame) -> DataFrame:
    return trips.select(PERIOD, ISSUE, *fact_columns())
