"""Source availability and coverage queries over the tables in a data folder."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from starmart.sources.availability import month_coverage, latest_month_by_day
from starmart.sources.tables import read_records, read_table

PUBLISHER_URL = "https://trips.example/files/"


def latest_period(
    spark: SparkSession,
    data_dir: str,
    first: date = date(2023, 5, 1),
    last: date = date(2024, 6, 30),
) -> DataFrame:
    """Return the latest monthly file available from the publisher on each day."""
    checks = read_table(spark, data_dir, "source_checks")
    return latest_month_by_day(checks, PUBLISHER_URL, first, last)


def period_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly coverage across both file schemas, with the fallback month for each gap."""
    drifted_df = read_table(spark, data_dir, "drifted_trips")
    return month_coverage(read_records(spark, data_dir), drifted_df)
