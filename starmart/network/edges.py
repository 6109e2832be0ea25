"""Edge lists for the zone graph."""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from starmart.operators.quantiles import exact_quantiles
from starmart.reports.routes import filter_timed_trips
from starmart.schema import ROUTE


def traffic_edges(trips: DataFrame) -> DataFrame:
    """Return edges ``(src, dst, weight)`` with the trip count of each inter-zone route."""
    return (
        _filter_inter_zone_trips(trips)
        .groupBy(*ROUTE)
        .count()
        .toDF("src", "dst", "weight")
    )


def travel_time_edges(trips: DataFrame, min_trips: int = 3) -> DataFrame:
    """Return ``(src, dst, cost)``: median seconds per route with ``min_trips`` or more timed trips."""
    medians = exact_quantiles(
        filter_timed_trips(_filter_inter_zone_trips(trips)),
        ROUTE,
        "seconds",
        {"cost": Fraction(1, 2)},
        "trips",
    )
    return (
        medians.where(col("trips") >= min_trips)
        .drop("trips")
        .toDF("src", "dst", "cost")
    )


def _filter_inter_zone_trips(trips: DataFrame) -> DataFrame:
    return trips.where(col("PULocationID") != col("DOLocationID"))
