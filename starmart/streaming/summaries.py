"""Summary tables that are updated incrementally with each micro-batch."""

from abc import ABC, abstractmethod
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit
from pyspark.sql.types import StructType

from starmart.functions.money import to_cents
from starmart.functions.values import all_not_null
from starmart.functions.wallclock import epoch_micros, hour_start, time_bucket
from starmart.plans.dimensions import unpivot_members
from starmart.schema import PERIOD, PICKUP
from starmart.sinks.partitioned import PartitionedTable
from starmart.sources.lookup import with_zone_attributes
from starmart.streaming.arrivals import process_available_batches
from starmart.streaming.dedup import DeduplicatedTable, day_partition
from starmart.streaming.merge import make_sum_merge, merge_batch


class StreamingSummaryTable(ABC):
    """Base class for a summary table stored in the same directory as its streaming checkpoint.

    The table is partitioned by an internal ``part`` column. A batch overwrites only the partitions
    it affects.
    """

    columns: str

    def __init__(self, spark: SparkSession, folder: str):
        schema = StructType.fromDDL(f"{self.columns}, part STRING")
        self._table = PartitionedTable(spark, folder, schema, ["part"])

    def read(self) -> DataFrame:
        """Return the summary of all records ingested so far."""
        return self._table.read().drop("part")

    def take_in(self, arrivals_df: DataFrame) -> None:
        """Update the summary with all pending files."""
        process_available_batches(arrivals_df, self._table.path, self.add_batch)

    @abstractmethod
    def add_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Update the summary with one batch of raw records. Replays are idempotent."""


class HourlyDemand(StreamingSummaryTable):
    """Raw pickup and passenger counts by hour and zone. Late records update their pickup hour."""

    columns = "hour_start TIMESTAMP_NTZ, PULocationID BIGINT, record_count BIGINT, passengers BIGINT"

    def add_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        updates_df = (
            batch_df.where(all_not_null(PICKUP))
            .groupBy(hour_start(col(PICKUP)).alias("hour_start"), "PULocationID")
            .agg(
                count("*").alias("record_count"),
                F.sum(coalesce("passenger_count", lit(0))).alias("passengers"),
            )
            .withColumn("part", day_partition(col("hour_start")))
        )
        merge_batch(
            self._table,
            make_sum_merge("record_count", "passengers"),
            updates_df,
            batch_id,
        )


class DimensionMembers(StreamingSummaryTable):
    """First month, last month and record count for each member of the four small dimensions."""

    columns = (
        "table_name STRING, member_id BIGINT, "
        "first_period STRING, last_period STRING, record_count BIGINT"
    )

    def add_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Upsert the batch's dimension members. Replays are idempotent."""
        # Grouping by month keeps this a hash aggregate; min() on a string needs a sort aggregate.
        updates_df = (
            unpivot_members(batch_df)
            .groupBy("table_name", "member_id", PERIOD)
            .agg(count("*").alias("record_count"))
            .withColumns({"first_period": col(PERIOD), "part": col("table_name")})
            .withColumnRenamed(PERIOD, "last_period")
        )
        merge_batch(self._table, self._combine, updates_df, batch_id)

    @staticmethod
    def _combine(existing_df: DataFrame, updates_df: DataFrame) -> DataFrame:
        return (
            existing_df.unionByName(updates_df)
            .groupBy("part", "table_name", "member_id")
            .agg(
                F.min("first_period").alias("first_period"),
                F.max("last_period").alias("last_period"),
                F.sum("record_count").alias("record_count"),
            )
        )


class BoroughRevenue(StreamingSummaryTable):
    """Deduplicated trip counts and revenue by pickup date and borough."""

    columns = (
        "pickup_date DATE, pickup_borough STRING, trip_count BIGINT, total_cents BIGINT"
    )

    def __init__(self, spark: SparkSession, folder: str, zones: DataFrame):
        super().__init__(spark, folder)
        self._zones = zones
        self._seen = DeduplicatedTable(spark, f"{folder}/_stream/seen")

    def add_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Add trips not seen in earlier batches to the daily totals. Replays are idempotent."""
        zone_totals_df = (
            self._seen.add_batch(batch_df, batch_id)
            .groupBy(col(PICKUP).cast("date").alias("pickup_date"), "PULocationID")
            .agg(
                count("*").alias("trip_count"),
                F.sum(to_cents("total_amount")).alias("total_cents"),
            )
            .withColumn("part", day_partition(col("pickup_date")))
        )
        updates_df = with_zone_attributes(
            zone_totals_df, self._zones, "PULocationID", pickup_borough="Borough"
        )
        merge_fn = make_sum_merge("trip_count", "total_cents")
        merge_batch(self._table, merge_fn, updates_df.drop("PULocationID"), batch_id)


class PickupSessions(StreamingSummaryTable):
    """Pickup sessions per zone. Inactivity longer than ``gap`` starts a new session.

    Stored sessions are split at midnight, so a batch affects only its own days. Pickups in the same
    time bucket of length ``gap`` always share a session, so at the default gap a batch produces at
    most 96 partial sessions per zone and day, regardless of volume. A late partial session that
    bridges two sessions merges them.
    """

    columns = (
        "PULocationID BIGINT, first_pickup TIMESTAMP_NTZ, "
        "last_pickup TIMESTAMP_NTZ, record_count BIGINT"
    )

    def __init__(
        self, spark: SparkSession, folder: str, gap: timedelta = timedelta(minutes=15)
    ):
        super().__init__(spark, folder)
        self._gap = gap

    def read(self) -> DataFrame:
        """Return complete sessions.

        Only partial sessions near midnight, at most two per zone and day, need to be merged.
        """
        sessions_df = super().read()
        gap = lit(self._gap)
        near_midnight = day_partition(col("first_pickup") - gap) != day_partition(
            col("last_pickup") + gap
        )
        merged_df = self._join_pieces(sessions_df.where(near_midnight), "PULocationID")
        return sessions_df.where(~near_midnight).unionByName(merged_df)

    def add_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Create, extend and merge sessions from the batch's pickups. Replays are idempotent."""
        bucket = time_bucket(
            epoch_micros(col(PICKUP)), self._gap // timedelta(microseconds=1)
        )
        partial_sessions_df = (
            batch_df.where(all_not_null("PULocationID", PICKUP))
            .groupBy(
                "PULocationID",
                col(PICKUP).cast("date").alias("day"),
                bucket.alias("slot"),
            )
            .agg(
                F.min(PICKUP).alias("first_pickup"),
                F.max(PICKUP).alias("last_pickup"),
                count("*").alias("record_count"),
            )
            .withColumn("part", day_partition(col("day")))
        )

        def merge_sessions(existing_df: DataFrame, updates_df: DataFrame) -> DataFrame:
            return self._join_pieces(
                existing_df.unionByName(updates_df), "PULocationID", "part"
            )

        merge_batch(
            self._table,
            merge_sessions,
            partial_sessions_df.drop("day", "slot"),
            batch_id,
        )

    def _join_pieces(self, sessions_df: DataFrame, *group_keys: str) -> DataFrame:
        window = Window.partitionBy(*group_keys).orderBy("first_pickup")
        previous_end = F.max("last_pickup").over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )
        return (
            sessions_df.withColumn(
                "after_pause", col("first_pickup") - previous_end > lit(self._gap)
            )
            .withColumn("spell", count_if("after_pause").over(window))
            .groupBy(*group_keys, "spell")
            .agg(
                F.min("first_pickup").alias("first_pickup"),
                F.max("last_pickup").alias("last_pickup"),
                F.sum("record_count").alias("record_count"),
            )
            .drop("spell")
        )
