"""Quarantine implausible trips using fixed validation rules."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, when

from starmart.functions.periods import period_of
from starmart.functions.values import concat_true_condition_names, all_not_null
from starmart.operators.joins import lookup_join
from starmart.schema import DROPOFF, PERIOD, PICKUP, ROUTE
from starmart.storage import replace_table


class ScreenedTrips(NamedTuple):
    """Trips that passed validation, and quarantined trips with their failure ``reasons``."""

    clean: DataFrame
    quarantined: DataFrame


def with_quarantine_reasons(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Add a ``reasons`` column listing every rule a trip fails, or null if it passes them all."""
    zone_flag_cols = [f"_listed_{location_col}" for location_col in ROUTE]
    for location_col, flag_col in zip(ROUTE, zone_flag_cols):
        zone_ids = zones.select(
            col("LocationID").alias(location_col), lit(True).alias(flag_col)
        )
        trips = lookup_join(trips, zone_ids, [location_col])
    rules = {
        "missing_time": ~all_not_null(PICKUP, DROPOFF),
        "reversed_time": col(DROPOFF) < col(PICKUP),
        "outside_month": period_of(col(PICKUP)) != col(PERIOD),
        "negative_total": col("total_amount") < 0,
        "no_distance": ~all_not_null("trip_distance") | (col("trip_distance") <= 0),
        "unlisted_zone": ~all_not_null(*zone_flag_cols),
    }
    return trips.withColumn("reasons", concat_true_condition_names(rules)).drop(
        *zone_flag_cols
    )


def screen_trips(trips: DataFrame, zones: DataFrame, folder: str) -> ScreenedTrips:
    """Overwrite ``<folder>/screened_trips`` in one pass, partitioned into clean and quarantined."""
    status = when(col("reasons").isNull(), "clean").otherwise("quarantined")
    screened = with_quarantine_reasons(trips, zones).withColumn("status", status)
    stored = replace_table(screened, f"{folder}/screened_trips", partition_by="status")
    return ScreenedTrips(
        clean=stored.where(col("status") == "clean").drop("status", "reasons"),
        quarantined=stored.where(col("status") == "quarantined").drop("status"),
    )
