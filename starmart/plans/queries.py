"""Star schema queries over all months in a data directory."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import asc_nulls_last, row_number

from starmart.plans import dimensions, star
from starmart.schema import PERIOD
from starmart.sources.lookup import require_unique_ids
from starmart.sources.tables import read_records, read_zones


def fact_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each month's distinct trips, numbered in file order, with foreign keys and measures."""
    return star.build_facts(star.assign_trip_ids(read_records(spark, data_dir)))


def datetime_dim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each trip's pickup and dropoff timestamps with their calendar attributes."""
    return star.build_datetimes(star.assign_trip_ids(read_records(spark, data_dir)))


def rate_code_dim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rate codes observed in each month, with their labels."""
    return _sorted_members(spark, data_dir, dimensions.RATE_CODE)


def payment_type_dim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the payment codes observed in each month, with their labels."""
    return _sorted_members(spark, data_dir, dimensions.PAYMENT_TYPE)


def pickup_location_dim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pickup locations observed in each month, with borough and zone."""
    return _sorted_members(spark, data_dir, dimensions.PICKUP_LOCATION)


def dropoff_location_dim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dropoff locations observed in each month, with borough and zone."""
    return _sorted_members(spark, data_dir, dimensions.DROPOFF_LOCATION)


def join_star(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the fact table to all five dimensions, returning one denormalized row per trip."""
    tables = star.prepare_star(
        read_records(spark, data_dir), read_zones(spark, data_dir)
    )
    return star.join_dimensions(tables)


def _sorted_members(
    spark: SparkSession, data_dir: str, dimension: dimensions.Dimension
) -> DataFrame:
    members = dimensions.extract_distinct_members(
        read_records(spark, data_dir), [dimension]
    )
    if not dimension.labels:
        zones = require_unique_ids(read_zones(spark, data_dir))
        members = dimensions.with_member_zones(members, zones)
    # Each window partition holds only a month's distinct codes or zones, regardless of trip volume.
    period_window = Window.partitionBy(PERIOD).orderBy(asc_nulls_last(dimension.key))
    sort_position = row_number().over(period_window).cast("long") - 1
    return dimension.build(members).withColumn("sort_position", sort_position)
