"""Read and write the tables in a data folder, each stored as ``<name>.parquet``.

- ``trips``: raw records from the first issue of every month. ``source_period`` is the month in the
  file name and ``source_pos`` is the record's position in that file; together they form its key.
- ``reissued_trips``: full months reissued by the publisher, with ``issue_no`` starting at 2.
- ``drifted_trips``: raw records for months with an older schema.
- ``zones``: the zone lookup, with raw attribute values.
- ``zone_revisions``: replacement rows for ``zones``, with ``revision_id`` and ``effective_at``.
- ``source_checks``: the publisher's HTTP responses, as ``url``, ``checked_at`` and ``status_code``.
"""

from pyspark.sql import DataFrame, SparkSession

from starmart.operators.dedup import keep_first
from starmart.schema import PERIOD, POSITION, RAW_SCHEMA, TRIP_SCHEMA, ZONE_SCHEMA
from starmart.sources.conform import require_convertible
from starmart.sources.lookup import replace_null_tokens, require_unique_ids
from starmart.sources.trip_files import content_columns, read_schema
from starmart.storage import replace_table


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its stored schema."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw records of every month's first issue, including duplicates and extra columns.

    As with monthly files, a missing column or a value that cannot be converted raises.
    """
    path = f"{data_dir}/trips.parquet"
    raw_df = spark.read.parquet(path, mergeSchema=True)
    schema = read_schema(raw_df.schema)
    if any(field.dataType != raw_df.schema[field.name].dataType for field in schema):
        raw_df = spark.read.schema(schema).parquet(path)
    records = raw_df.select(PERIOD, POSITION, *content_columns(schema))
    has_current_schema = all(field in schema.fields for field in TRIP_SCHEMA)
    return records if has_current_schema else require_convertible(records)


def read_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all trips, deduplicated within each month by keeping the first occurrence.

    Extra columns are part of the deduplication key and are dropped afterwards.
    """
    return keep_first(read_records(spark, data_dir), POSITION).select(*RAW_SCHEMA.names)


def read_raw_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the zone lookup as stored, without replacing null tokens."""
    return spark.read.schema(ZONE_SCHEMA).parquet(f"{data_dir}/zones.parquet")


def read_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the zone lookup, replacing null tokens with null."""
    return replace_null_tokens(read_raw_zones(spark, data_dir))


def read_zone_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read corrections to the zone lookup, replacing null tokens with null."""
    return replace_null_tokens(read_table(spark, data_dir, "zone_revisions"))


def write_data_folder(records: DataFrame, zones: DataFrame, data_dir: str) -> None:
    """Overwrite a data folder's ``trips`` and ``zones``, the only tables most queries need.

    Trips are partitioned by month, so queries that filter on month benefit from partition pruning.
    """
    require_unique_ids(zones)
    replace_table(records, f"{data_dir}/trips.parquet", partition_by=PERIOD)
    replace_table(zones, f"{data_dir}/zones.parquet")
