"""Individual steps of the star schema build, for tracing a published value to its source.

Each query runs the actual build code up to one step, across all months.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, explode, lit, when

from starmart.errors import BadSourceError
from starmart.functions.periods import file_name, period_of, previous_period
from starmart.functions.values import (
    code_to_label,
    concat_true_condition_names,
    nan_to_null,
    all_not_null,
)
from starmart.functions.wallclock import CALENDAR_PARTS
from starmart.operators.dedup import keep_first
from starmart.operators.joins import lookup_join
from starmart.operators.running import rank_keys_nulls_last
from starmart.plans import star
from starmart.plans.dimensions import (
    DIMENSIONS,
    PAYMENT_TYPE,
    RATE_CODE,
    extract_distinct_members,
)
from starmart.schema import DROPOFF, PERIOD, PICKUP, POSITION, ROUTE
from starmart.sinks.warehouse import FolderWarehouse
from starmart.sources.conform import BAD_COLUMNS, convert_and_flag
from starmart.sources.lookup import with_zone_attributes
from starmart.sources.tables import read_records, read_table, read_zones
from starmart.storage import new_folder, checkpoint_frame


def scan_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all columns of the raw records, replacing NaN with null as the build does."""
    return nan_to_null(read_records(spark, data_dir))


def to_timestamp(spark: SparkSession, data_dir: str, strict: bool = False) -> DataFrame:
    """Parse the legacy schema's string timestamps and flag the columns that fail to parse.

    Blank strings become null. Malformed strings also become null and are flagged in
    ``bad_columns``; with ``strict`` they raise ``BadSourceError`` instead, as in a refresh.
    """
    flagged = convert_and_flag(read_table(spark, data_dir, "drifted_trips"))
    bad_ts_cols = concat_true_condition_names(
        {ts_col: col(BAD_COLUMNS).contains(ts_col) for ts_col in (PICKUP, DROPOFF)}
    )
    parsed = flagged.select(
        PERIOD, POSITION, PICKUP, DROPOFF, bad_ts_cols.alias(BAD_COLUMNS)
    )
    if strict and (bad_row := parsed.where(all_not_null(BAD_COLUMNS)).first()):
        raise BadSourceError(
            f"Bad {bad_row[BAD_COLUMNS]} in record {bad_row[POSITION]} of {bad_row[PERIOD]}"
        )
    return parsed


def dedup_keep_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the records, keeping the first occurrence of each."""
    return keep_first(read_records(spark, data_dir), POSITION)


def dense_row_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the file position and assigned ``trip_id`` of each deduplicated record."""
    return star.assign_trip_ids(read_records(spark, data_dir)).select(
        PERIOD, POSITION, "trip_id"
    )


def project_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each record's fact table measures, in published column order."""
    return scan_parquet(spark, data_dir).select(PERIOD, POSITION, *star.MEASURES)


def rename_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each record's codes and location ids, aliased to their foreign key names."""
    foreign_keys = (dimension.foreign_key() for dimension in DIMENSIONS)
    return read_records(spark, data_dir).select(PERIOD, POSITION, *foreign_keys)


def derive_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's timestamps with all derived calendar parts."""
    return read_records(spark, data_dir).select(
        PERIOD, POSITION, *star.datetime_columns()
    )


def date_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the hour (0-23) of each record's pickup and dropoff."""
    return _calendar_part(read_records(spark, data_dir), "hour")


def date_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the day of month of each record's pickup and dropoff."""
    return _calendar_part(read_records(spark, data_dir), "day")


def date_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the month (1-12) of each record's pickup and dropoff."""
    return _calendar_part(read_records(spark, data_dir), "month")


def date_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the year of each record's pickup and dropoff."""
    return _calendar_part(read_records(spark, data_dir), "year")


def date_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the weekday (Monday=0, Sunday=6) of each record's pickup and dropoff."""
    return _calendar_part(read_records(spark, data_dir), "weekday")


def decode_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each record's rate code and payment type to their labels."""
    labels = (
        code_to_label(col(dimension.source), dimension.labels).alias(
            f"{dimension.role}_name"
        )
        for dimension in (RATE_CODE, PAYMENT_TYPE)
    )
    return read_records(spark, data_dir).select(PERIOD, POSITION, *labels)


def period_format(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count records by source period and pickup month, adding the pickup month's file name."""
    counts = _count_by_pickup_month(read_records(spark, data_dir))
    return counts.withColumn("file_name", file_name(col("pickup_period")))


def period_previous(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the records in each monthly file with a pickup in the previous calendar month."""
    prev_period = previous_period(col(PERIOD))
    carried_over = when(
        col("pickup_period") == prev_period, col("record_count")
    ).otherwise(0)
    return (
        _count_by_pickup_month(read_records(spark, data_dir))
        .groupBy(PERIOD)
        .agg(
            prev_period.alias("previous_period"),
            F.sum(carried_over).alias("carried_over"),
        )
    )


def distinct_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct members of the four small dimensions per month, including null."""
    return extract_distinct_members(read_records(spark, data_dir))


def sort_nulls_last(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each member's sort position in its published dimension (ascending, nulls last)."""
    members = distinct_keys(spark, data_dir)
    return rank_keys_nulls_last(
        members, [PERIOD, "table_name"], "member_id", "sort_position"
    )


def join_lookup_left(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join the distinct pickup and dropoff location ids to the zone lookup."""
    location_id = explode(array(*ROUTE))
    distinct_ids = (
        read_records(spark, data_dir)
        .select(location_id.alias("location_id"))
        .distinct()
    )
    zones = read_zones(spark, data_dir)
    return with_zone_attributes(
        distinct_ids, zones, "location_id", borough="Borough", zone="Zone"
    )


def join_surrogate_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each fact's total amount with its timestamps, joined on ``datetime_id``."""
    tables = _build_full_star(spark, data_dir)
    joined = star.join_datetimes(tables[star.FACT_TABLE], tables[star.DATETIME_DIM])
    return joined.select(PERIOD, "trip_id", "total_amount", PICKUP, DROPOFF)


def join_null_safe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each record to the rate code dimension; a null code matches the null member."""
    records = read_records(spark, data_dir)
    members = checkpoint_frame(
        RATE_CODE.build(extract_distinct_members(records, [RATE_CODE]))
    )
    record_keys = records.select(PERIOD, POSITION, RATE_CODE.foreign_key())
    return lookup_join(
        record_keys, members.withColumn("matched", lit(True)), [PERIOD, RATE_CODE.key]
    )


def star_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row counts and key statistics for each month's six tables, before publishing."""
    return star.describe_months(_build_full_star(spark, data_dir))


def sink_replace_table(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Overwrite the fact table in a folder warehouse with all months, then read it back."""
    warehouse = FolderWarehouse(spark, target or new_folder(spark, "facts"))
    facts = star.build_facts(star.assign_trip_ids(read_records(spark, data_dir)))
    warehouse.replace(star.FACT_TABLE, facts)
    return warehouse.read(star.FACT_TABLE)


def sink_table_set(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Overwrite a folder warehouse's six tables with all months and summarize the stored data."""
    warehouse = FolderWarehouse(spark, target or new_folder(spark, "star"))
    loaded = warehouse.publish(_build_full_star(spark, data_dir))
    return star.describe_months(
        {table.name: warehouse.read(table.name) for table in loaded}
    )


def _build_full_star(spark: SparkSession, data_dir: str) -> star.StarSchema:
    return star.prepare_star(read_records(spark, data_dir), read_zones(spark, data_dir))


def _calendar_part(records: DataFrame, part: str) -> DataFrame:
    extract = CALENDAR_PARTS[part]
    part_cols = (
        extract(ts_col).alias(f"{role}_{part}")
        for role, ts_col in star.TIME_ROLES.items()
    )
    return records.select(PERIOD, POSITION, *part_cols)


def _count_by_pickup_month(records: DataFrame) -> DataFrame:
    return records.groupBy(PERIOD, period_of(col(PICKUP)).alias("pickup_period")).agg(
        count("*").alias("record_count")
    )
