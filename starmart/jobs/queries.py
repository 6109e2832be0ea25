"""Run the load jobs on a data directory. ``target`` defaults to a new shared directory."""

from pyspark.sql import DataFrame, SparkSession

from starmart.jobs.backfill import StarArchive, backfill
from starmart.jobs.drifted import load_convertible_months, split_convertible_records
from starmart.jobs.refresh import get_latest_month, publish_month
from starmart.plans.star import FACT_TABLE, describe_months, describe_tables
from starmart.schema import DROPOFF, PERIOD, PICKUP, POSITION
from starmart.sinks.warehouse import ConnectorWarehouse
from starmart.sources.conform import BAD_COLUMNS
from starmart.sources.tables import read_records, read_table, read_zones
from starmart.storage import new_folder


def publish_external_warehouse(
    spark: SparkSession, data_dir: str, warehouse: ConnectorWarehouse | None = None
) -> DataFrame:
    """Publish the latest month's six tables through a connector, then read back and summarize them.

    ``warehouse`` holds the connector name and the caller's credentials. If omitted, this is a
    dry run: the same calls go to Spark's ORC connector and a new shared directory.
    """
    if not warehouse:
        folder = new_folder(spark, "external")
        warehouse = ConnectorWarehouse(
            spark,
            "orc",
            f"{folder}/{{}}",
            {},
            f"{folder}/_starmart",
            table_option="path",
        )
    month = get_latest_month(read_records(spark, data_dir))
    published = publish_month(month, read_zones(spark, data_dir), warehouse)
    return describe_tables(
        {table.name: warehouse.read(table.name) for table in published.tables}
    )


def backfill_all_months(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    pause_after: str = "2023-12",
) -> DataFrame:
    """Backfill the star schema of every month and return the table sizes per month.

    The first run stops after ``pause_after``, and the second resumes from the archive's state.
    """
    records = read_records(spark, data_dir)
    zones = read_zones(spark, data_dir)
    archive = StarArchive(spark, target or new_folder(spark, "archive"))
    backfill(records, zones, archive, last=pause_after)
    backfill(records, zones, archive)
    return describe_months(archive.read()).drop("min_key")


def refresh_drifted_months(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Archive the legacy-schema months that have no conversion errors and return their facts."""
    archive = StarArchive(spark, target or new_folder(spark, "archive"))
    records = read_table(spark, data_dir, "drifted_trips")
    load_convertible_months(records, read_zones(spark, data_dir), archive)
    return archive.read()[FACT_TABLE]


def conform_drifted_trips(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Convert legacy-schema records, quarantine invalid ones, and return each record's result."""
    records = read_table(spark, data_dir, "drifted_trips")
    split = split_convertible_records(records, target or new_folder(spark, "conformed"))
    return split.converted.select(
        PERIOD,
        POSITION,
        PICKUP,
        DROPOFF,
        "passenger_count",
        "RatecodeID",
        "payment_type",
        "Airport_fee",
        BAD_COLUMNS,
    )
