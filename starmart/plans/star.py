"""Build the six star schema tables from raw records covering any number of months.

Every table starts with ``source_period``, and its key is unique within that period. Use
``drop_period`` to get the published schema for a single month.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, coalesce, col, count, count_if, lit

from starmart.functions.wallclock import CALENDAR_PARTS
from starmart.operators.dedup import Deduplication, keep_first
from starmart.operators.joins import lookup_join
from starmart.operators.reshape import empty_frame, union_by_name
from starmart.operators.running import number_rows
from starmart.plans.dimensions import (
    DIMENSIONS,
    DROPOFF_LOCATION,
    PAYMENT_TYPE,
    PICKUP_LOCATION,
    RATE_CODE,
    with_member_zones,
    extract_distinct_members,
)
from starmart.schema import DROPOFF, PERIOD, PICKUP, POSITION, RAW_SCHEMA, ZONE_SCHEMA
from starmart.session import repartition_if_needed, estimate_shuffle_partitions
from starmart.sources.lookup import require_unique_ids
from starmart.storage import checkpoint_frame, materialize, compression_options

StarSchema = dict[str, DataFrame]

FACT_TABLE = "fact_table"
DATETIME_DIM = "datetime_dim"
TIME_ROLES = {"pickup": PICKUP, "dropoff": DROPOFF}

# Fact table measures, in published column order.
MEASURES = (
    "passenger_count",
    "trip_distance",
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "improvement_surcharge",
    "total_amount",
    "congestion_surcharge",
    "Airport_fee",
)

# Primary key of each table, in publish order: the fact table follows the dimensions it references.
TABLE_KEYS = {
    DATETIME_DIM: "datetime_id",
    **{dimension.table: dimension.key for dimension in DIMENSIONS},
    FACT_TABLE: "trip_id",
}


def assign_trip_ids(
    records: DataFrame, deduplicate: Deduplication = keep_first
) -> DataFrame:
    """Deduplicate records and assign a zero-based ``trip_id`` per month, in file order."""
    return number_rows(deduplicate(records, POSITION), [PERIOD], [POSITION], "trip_id")


def empty_trips(spark: SparkSession) -> DataFrame:
    """Return an empty trips DataFrame with ``trip_id``, for deriving table schemas."""
    return empty_frame(spark, RAW_SCHEMA).withColumn("trip_id", col(POSITION))


def fact_columns() -> list[Column | str]:
    """Return the published fact table columns, to be selected from trips with a ``trip_id``.

    Each dimension is keyed by a value already on the trip, so the foreign keys need no join.
    """
    return [
        "trip_id",
        "VendorID",
        col("trip_id").alias("datetime_id"),
        RATE_CODE.foreign_key(),
        "store_and_fwd_flag",
        PICKUP_LOCATION.foreign_key(),
        DROPOFF_LOCATION.foreign_key(),
        PAYMENT_TYPE.foreign_key(),
        *MEASURES,
    ]


def build_facts(trips: DataFrame) -> DataFrame:
    """Build the fact table, one row per trip, from trips with a ``trip_id``."""
    return trips.select(PERIOD, *fact_columns())


def datetime_columns() -> list[Column | str]:
    """Return the pickup and dropoff timestamp columns, each followed by its calendar parts."""
    columns = []
    for role, ts_col in TIME_ROLES.items():
        columns.append(ts_col)
        columns.extend(
            extract(ts_col).alias(f"{role}_{name}")
            for name, extract in CALENDAR_PARTS.items()
        )
    return columns


def build_datetimes(trips: DataFrame) -> DataFrame:
    """Build the datetime dimension, one row per trip id; equal timestamps are not deduplicated."""
    return trips.select(
        PERIOD, col("trip_id").alias("datetime_id"), *datetime_columns()
    )


def prepare_star(
    records: DataFrame, zones: DataFrame, deduplicate: Deduplication = keep_first
) -> StarSchema:
    """Build all six tables from raw records, in publish order.

    The records are read only here, once by default, and the trips are materialized with their ids
    in the shared folder. Each table scans only the columns it needs, and all six stay consistent
    even if the source changes later.

    The small dimensions are computed together and sorted by key, nulls last. Duplicate ids in the
    zone lookup are rejected.
    """
    require_unique_ids(zones)
    trips_with_ids = assign_trip_ids(records, deduplicate).select(
        *RAW_SCHEMA.names, "trip_id"
    )
    trips = materialize(trips_with_ids, **compression_options(records.sparkSession))
    members = with_member_zones(extract_distinct_members(trips), zones)
    return _assemble_star(
        trips, checkpoint_frame(members.orderBy(asc_nulls_last("member_id")))
    )


def empty_star(spark: SparkSession) -> StarSchema:
    """Return the six tables as empty DataFrames, for deriving their schemas."""
    trips = empty_trips(spark)
    return _assemble_star(
        trips,
        with_member_zones(
            extract_distinct_members(trips), empty_frame(spark, ZONE_SCHEMA)
        ),
    )


def drop_period(star: StarSchema) -> StarSchema:
    """Drop the period column from a single month's tables for publishing."""
    return {name: table.drop(PERIOD) for name, table in star.items()}


def join_datetimes(facts: DataFrame, datetimes: DataFrame) -> DataFrame:
    """Left join facts one-to-one to an equally large table keyed by ``datetime_id``."""
    # Putting the id before the period lets Spark sort both sides using only the id's sort prefix.
    join_keys = ["datetime_id", *_period_columns(facts)]
    num_partitions = estimate_shuffle_partitions(facts)
    return repartition_if_needed(facts, num_partitions, join_keys).join(
        repartition_if_needed(datetimes, num_partitions, join_keys), join_keys, "left"
    )


def join_dimensions(star: StarSchema) -> DataFrame:
    """Denormalize the star into one row per fact, with attributes placed after their foreign key.

    Accepts a prepared, archived or published star. ``dimensions_matched`` counts the dimensions
    with a matching member; a null key matches the null member. The small dimensions are joined
    without shuffling the facts.
    """
    facts = star[FACT_TABLE]
    attributes = {
        key: star[name].drop(PERIOD, key).columns
        for name, key in TABLE_KEYS.items()
        if name != FACT_TABLE
    }

    def with_match_flag(table: str) -> DataFrame:
        return star[table].withColumn(f"_found_{TABLE_KEYS[table]}", lit(1))

    joined = join_datetimes(facts, with_match_flag(DATETIME_DIM))
    for dimension in DIMENSIONS:
        joined = lookup_join(
            joined,
            with_match_flag(dimension.table),
            [dimension.key, *_period_columns(facts)],
        )

    columns = [
        column for name in facts.columns for column in (name, *attributes.get(name, ()))
    ]
    match_count = sum(coalesce(f"_found_{key}", lit(0)) for key in attributes)
    return joined.select(*columns, match_count.alias("dimensions_matched")).drop(
        "datetime_id"
    )


def describe_tables(star: StarSchema) -> DataFrame:
    """Return the row count, column count and key statistics of each table in a published star."""
    return union_by_name(
        star[name].select(
            lit(name).alias("table_name"),
            lit(order).alias("publish_order"),
            lit(len(star[name].columns)).alias("column_count"),
            *_key_stats(col(key)),
        )
        for order, (name, key) in enumerate(TABLE_KEYS.items(), start=1)
    )


def describe_months(star: StarSchema) -> DataFrame:
    """Return the row count and key statistics per month and table."""
    keys = union_by_name(
        star[name].select(PERIOD, lit(name).alias("table_name"), col(key).alias("key"))
        for name, key in TABLE_KEYS.items()
    )
    return keys.groupBy(PERIOD, "table_name").agg(*_key_stats(col("key")))


def _assemble_star(trips: DataFrame, members: DataFrame) -> StarSchema:
    return {
        DATETIME_DIM: build_datetimes(trips),
        **{dimension.table: dimension.build(members) for dimension in DIMENSIONS},
        FACT_TABLE: build_facts(trips),
    }


def _period_columns(table: DataFrame) -> list[str]:
    """Return ``[PERIOD]`` if the table has that column; published tables do not."""
    return [PERIOD] if PERIOD in table.columns else []


def _key_stats(key: Column) -> list[Column]:
    return [
        count("*").alias("row_count"),
        count_if(key.isNull()).alias("null_keys"),
        F.min(key).alias("min_key"),
        F.max(key).alias("max_key"),
    ]
