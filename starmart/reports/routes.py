"""Route volume and travel time reports."""

from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    desc,
    hour,
    row_number,
    sort_array,
    when,
)

from starmart.functions.money import to_cents
from starmart.functions.values import all_not_null
from starmart.functions.wallclock import elapsed_seconds
from starmart.operators.quantiles import exact_quantiles
from starmart.schema import DROPOFF, PERIOD, PICKUP, ROUTE
from starmart.sources.lookup import with_zone_attributes


def count_borough_flows(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Return trips, revenue and reverse-direction trips by origin and destination borough."""
    routes = trips.groupBy(*ROUTE).agg(
        count("*").alias("trips"), F.sum(to_cents("total_amount")).alias("cents")
    )
    routes = with_zone_attributes(
        routes, zones, "PULocationID", pickup_borough="Borough"
    )
    routes = with_zone_attributes(
        routes, zones, "DOLocationID", dropoff_borough="Borough"
    )
    origin = col("pickup_borough")
    destination = col("dropoff_borough")
    trip_count = col("trip_count")
    origin_total = F.sum(trip_count).over(Window.partitionBy(origin))
    unordered_pair = sort_array(array(origin, destination))
    pair_total = F.sum(trip_count).over(Window.partitionBy(unordered_pair))
    return_trips = when(origin.eqNullSafe(destination), trip_count).otherwise(
        pair_total - trip_count
    )
    return (
        routes.groupBy(origin, destination)
        .agg(F.sum("trips").alias("trip_count"), F.sum("cents").alias("total_cents"))
        .select(
            origin,
            destination,
            trip_count,
            (trip_count / origin_total).alias("origin_share"),
            return_trips.alias("return_trips"),
            "total_cents",
        )
    )


def rank_busiest_routes(
    trips: DataFrame, zones: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return the ``top_n`` routes per month and pickup borough, breaking ties by lowest ids."""
    routes = (
        trips.where(all_not_null(*ROUTE))
        .groupBy(PERIOD, *ROUTE)
        .agg(count("*").alias("trip_count"))
    )
    window = Window.partitionBy(PERIOD, "pickup_borough").orderBy(
        desc("trip_count"), *ROUTE
    )
    top_routes = (
        with_zone_attributes(
            routes, zones, "PULocationID", pickup_borough="Borough", pickup_zone="Zone"
        )
        .withColumn("route_rank", row_number().over(window))
        .where(col("route_rank") <= top_n)
    )
    return with_zone_attributes(
        top_routes, zones, "DOLocationID", dropoff_zone="Zone"
    ).select(
        PERIOD,
        "pickup_borough",
        "route_rank",
        *ROUTE,
        "pickup_zone",
        "dropoff_zone",
        "trip_count"
    )


def filter_timed_trips(trips: DataFrame) -> DataFrame:
    """Add the duration in whole ``seconds``; keep trips of 1s or more with both location ids."""
    return trips.withColumn(
        "seconds", elapsed_seconds(col(PICKUP), col(DROPOFF))
    ).where(all_not_null(*ROUTE) & (col("seconds") > 0))


def measure_travel_times(trips: DataFrame) -> DataFrame:
    """Compute the exact median and p90 trip duration by route and quarter of the day."""
    return exact_quantiles(
        filter_timed_trips(trips).withColumn(
            "day_quarter", (hour(PICKUP) / 6).cast("int")
        ),
        [*ROUTE, "day_quarter"],
        "seconds",
        {"median_seconds": Fraction(1, 2), "p90_seconds": Fraction(9, 10)},
        count="trip_count",
    )
