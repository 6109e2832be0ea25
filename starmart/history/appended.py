"""Append-only fact history with a single surrogate key sequence across all months."""

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from starmart.plans.star import fact_columns, empty_trips, assign_trip_ids
from starmart.schema import DROPOFF, PERIOD, PICKUP
from starmart.sinks.lease import sole_writer
from starmart.sinks.ledger import MonthLedger
from starmart.sinks.partitioned import PartitionedTable, partition_values


class FactHistory:
    """Fact table with trip timestamps, partitioned by month and keyed by ``trip_key``.

    Keys are assigned contiguously from 0 in load order and never change.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._ledger = MonthLedger(spark, folder)
        schema = _build_keyed_facts(empty_trips(spark), first_key=0).schema
        self._table = PartitionedTable(spark, folder, schema, [PERIOD])

    def read(self) -> DataFrame:
        """Read the facts of all committed months, excluding partial output of interrupted loads."""
        return self._table.read().where(col(PERIOD).isin(list(self._ledger.entries())))

    def append(self, records: DataFrame) -> list[str]:
        """Load the months in ``records`` that are not stored yet, oldest first, and return them."""
        with sole_writer(self._table.spark, self._table.path):
            loaded = self._ledger.entries()
            pending = [
                month
                for month in partition_values(records, PERIOD)
                if month not in loaded
            ]
            next_key = sum(loaded.values())
            for period in pending:
                next_key += self._load(
                    period, records.where(col(PERIOD) == period), next_key
                )
        return pending

    def _load(self, period: str, records: DataFrame, first_key: int) -> int:
        metrics = Observation()
        facts = _build_keyed_facts(assign_trip_ids(records), first_key)
        # Use max rather than count so the metric stays correct if Spark reruns a task.
        self._table.replace_partitions(
            facts.observe(metrics, F.max("trip_id").alias("last_id"))
        )
        trip_count = metrics.get["last_id"] + 1
        self._ledger.record(period, trip_count)
        return trip_count


def _build_keyed_facts(trips: DataFrame, first_key: int) -> DataFrame:
    trip_key = (col("trip_id") + first_key).alias("trip_key")
    return trips.select(trip_key, PERIOD, *fact_columns(), PICKUP, DROPOFF)
