"""Fact tables organised by event time rather than by source file."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    dayofmonth,
    hour,
    lit,
    month,
    weekday,
    when,
    year,
)
from pyspark.sql.types import StructType

from starmart.functions.money import to_cents
from starmart.functions.periods import period_of
from starmart.functions.values import all_not_null
from starmart.functions.wallclock import hour_id, hour_start
from starmart.operators.dedup import keep_first
from starmart.operators.reshape import explode_variants
from starmart.plans.star import TIME_ROLES, fact_columns, assign_trip_ids
from starmart.schema import DROPOFF, PERIOD, PICKUP, POSITION, RAW_SCHEMA
from starmart.sinks.partitioned import PartitionedTable, partition_values
from starmart.storage import replace_table


def write_hourly_star(records: DataFrame, folder: str) -> DataFrame:
    """Write ``fact_table`` with two hour keys and their shared ``hour_dim``; return the dimension.

    The per-trip datetime dimension is as large as the fact table. This dimension has hourly grain,
    and the exact timestamps are stored in the fact table instead.
    """
    hour_keys = [
        hour_id(col(name)).alias(f"{role}_hour_id") for role, name in TIME_ROLES.items()
    ]
    facts = assign_trip_ids(records).select(
        PERIOD, *fact_columns(), *hour_keys, PICKUP, DROPOFF
    )
    stored_facts = replace_table(facts.drop("datetime_id"), f"{folder}/fact_table")
    return replace_table(build_hour_dimension(stored_facts), f"{folder}/hour_dim")


def build_hour_dimension(trips: DataFrame) -> DataFrame:
    """Build one row per hour with a pickup or dropoff, keyed by a stable YYYYMMDDHH ``hour_id``."""
    start = col("hour_start")
    trip_events = explode_variants(
        {"hour_start": hour_start(col(PICKUP)), "is_pickup": lit(True)},
        {"hour_start": hour_start(col(DROPOFF)), "is_pickup": lit(False)},
    )
    return (
        trips.select(trip_events)
        .where(all_not_null("hour_start"))
        .groupBy(start)
        .agg(
            count_if("is_pickup").alias("pickups"),
            count_if(~col("is_pickup")).alias("dropoffs"),
        )
        .select(
            hour_id(start).alias("hour_id"),
            start,
            hour(start).alias("hour_of_day"),
            dayofmonth(start).alias("day_of_month"),
            month(start).alias("month_no"),
            year(start).alias("year_no"),
            weekday(start).alias("weekday_no"),
            "pickups",
            "dropoffs",
        )
    )


class TripsByDay:
    """Trip table partitioned by pickup date, then by source file month.

    Each file has its own partition within a day. Late-arriving records are added without reading
    or rewriting existing rows, and reloading a file replaces its previous output across all dates.
    """

    def __init__(self, spark: SparkSession, folder: str):
        schema = StructType(list(RAW_SCHEMA)).add("pickup_date", "date")
        self._table = PartitionedTable(spark, folder, schema, ["pickup_date", PERIOD])

    def read(self) -> DataFrame:
        """Read the stored trips. Filtering on ``pickup_date`` enables partition pruning."""
        return self._table.read()

    def load(self, records: DataFrame) -> None:
        """Load full months of trips. Rebalancing merges small partitions and splits skewed ones."""
        trips = keep_first(records, POSITION).withColumn(
            "pickup_date", col(PICKUP).cast("date")
        )
        period_filter = col(PERIOD).isin(partition_values(records, PERIOD))
        self._table.replace_where(period_filter, trips.hint("rebalance", "pickup_date"))

    def summary(self) -> DataFrame:
        """Summarize daily trips and revenue, and count trips from later or earlier source files."""
        pickup_month = period_of(col("pickup_date"))

        def count_trips_where(condition):
            return F.sum(when(condition, col("trips")).otherwise(0))

        return (
            self.read()
            .groupBy("pickup_date", PERIOD)
            .agg(
                count("*").alias("trips"),
                F.sum(to_cents("total_amount")).alias("cents"),
            )
            .groupBy("pickup_date")
            .agg(
                F.sum("trips").alias("trip_count"),
                count("*").alias("source_months"),
                count_trips_where(col(PERIOD) > pickup_month).alias("late_trips"),
                count_trips_where(col(PERIOD) < pickup_month).alias("early_trips"),
                F.sum("cents").alias("total_cents"),
            )
        )
