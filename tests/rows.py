"""Helpers for building small test inputs. All trips and zones are synthetic."""

import csv
from contextlib import contextmanager
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from starmart.operators.joins import BROADCAST_SETTING, SALT_SETTING
from starmart.schema import (
    DROPOFF,
    PERIOD,
    PICKUP,
    POSITION,
    RAW_SCHEMA,
    TRIP_SCHEMA,
    ZONE_SCHEMA,
)
from starmart.sources.lookup import replace_null_tokens

TRIP_ARROW_SCHEMA = to_arrow_schema(TRIP_SCHEMA)
TRIP_WITH_NOTE_ARROW_SCHEMA = TRIP_ARROW_SCHEMA.append(pa.field("note", pa.string()))
RAW_ARROW_SCHEMA = to_arrow_schema(RAW_SCHEMA)
ZONE_ARROW_SCHEMA = to_arrow_schema(ZONE_SCHEMA)
REVISION_ARROW_SCHEMA = pa.schema(
    [
        ("revision_id", pa.int64()),
        *ZONE_ARROW_SCHEMA,
        ("effective_at", pa.timestamp("us")),
    ]
)

# Disable broadcast joins for all lookups and treat every frequent join key as skewed.
NO_BROADCAST_CONFIG = {
    BROADCAST_SETTING: -1,
    SALT_SETTING: 3,
    "spark.sql.autoBroadcastJoinThreshold": -1,
}

ZONES = [
    (10, "North", "Airfield", "Airfield"),
    (20, "South", "Market", "Outer"),
    (21, "South", "Market", "Outer"),
    (30, "Unknown", "NV", "N/A"),
    (31, "Unknown", "NA", "N/A"),
    (40, "West", "Unvisited", "Outer"),
]


def parse_timestamp(text, **offset):
    """Parse an ISO string as a wall-clock timestamp and add an optional offset."""
    return datetime.fromisoformat(text) + timedelta(**offset)


def trip(
    pickup=parse_timestamp("2024-03-04 08:00"),
    dropoff=parse_timestamp("2024-03-04 08:20"),
    **changes,
):
    """Build a trip record with default values and optional column overrides."""
    defaults = {
        **dict.fromkeys(TRIP_SCHEMA.names, 0),
        "VendorID": 1,
        PICKUP: pickup,
        DROPOFF: dropoff,
        "passenger_count": 1,
        "trip_distance": 2.0,
        "RatecodeID": 1,
        "store_and_fwd_flag": "N",
        "PULocationID": 20,
        "DOLocationID": 21,
        "payment_type": 1,
        "fare_amount": 10.0,
        "total_amount": 10.0,
    }
    return {**defaults, **changes}


def make_trips_with_totals(*totals, **changes):
    """Build one trip record for each total amount."""
    return [trip(total_amount=float(total), **changes) for total in totals]


def make_month_records(period, trips, start=0):
    """Build one month's raw records by adding the period and row position to each trip."""
    return [
        {PERIOD: period, POSITION: position, **row}
        for position, row in enumerate(trips, start)
    ]


def make_records_df(spark, *months):
    """Create a DataFrame of raw records from ``make_month_records`` results."""
    rows = [row for month in months for row in month]
    return spark.createDataFrame(
        pa.Table.from_pylist(rows, RAW_ARROW_SCHEMA), RAW_SCHEMA
    )


def make_arrow_table(rows, schema):
    """Create an Arrow table from tuples."""
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def make_df(spark, rows, schema_ddl):
    """Create a DataFrame from tuples and a DDL schema such as ``"a long, b string"``."""
    schema = StructType.fromDDL(schema_ddl)
    return spark.createDataFrame(
        make_arrow_table(rows, to_arrow_schema(schema)), schema
    )


def make_zones_df(spark, zones=ZONES):
    return replace_null_tokens(
        spark.createDataFrame(make_arrow_table(zones, ZONE_ARROW_SCHEMA))
    )


def with_column_types(schema, **type_overrides):
    """Return the Arrow schema with the given column types overridden."""
    return pa.schema(
        [(field.name, type_overrides.get(field.name, field.type)) for field in schema]
    )


def drop_field(schema, name):
    """Return the Arrow schema without the named field."""
    return schema.remove(schema.names.index(name))


def write_file(path, rows, schema=TRIP_ARROW_SCHEMA, **options):
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, schema), path, **options)
    return str(path)


def write_month(directory, period, trips, schema=TRIP_ARROW_SCHEMA, **options):
    return write_file(
        Path(directory, f"yellow_tripdata_{period}.parquet"), trips, schema, **options
    )


def write_lookup(path, zones=ZONES):
    with open(path, "w", newline="", encoding="utf-8") as file:
        csv.writer(file, quoting=csv.QUOTE_STRINGS).writerows(
            [ZONE_SCHEMA.names, *zones]
        )
    return str(path)


def collect_sorted_rows(df, *columns):
    """Collect a DataFrame's rows as tuples, sorted with nulls last."""
    table = (df.select(*columns) if columns else df).toArrow()
    rows = zip(*(column.to_pylist() for column in table.columns))
    return sorted(rows, key=lambda row: [(value is None, value) for value in row])


def list_data_files(directory):
    """List Parquet files recursively. Spark never reuses names, so equal lists mean no rewrite."""
    return sorted(
        path
        for path in Path(directory).rglob("*.parquet")
        if "_starmart" not in path.parts
    )


@contextmanager
def settings(spark, values):
    """Override Spark session config for the duration of a ``with`` block."""
    original_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def corrupt_column(path, column_name):
    """Overwrite the first bytes of a Parquet column chunk, leaving the footer intact."""
    row_group = pq.read_metadata(path).row_group(0)
    chunks = map(row_group.column, range(row_group.num_columns))
    chunk = next(chunk for chunk in chunks if chunk.path_in_schema == column_name)
    with open(path, "r+b") as file:
        file.seek(chunk.dictionary_page_offset or chunk.data_page_offset)
        file.write(b"\xff" * 16)
