"""Pickup demand reports by time and location."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    explode,
    hour,
    lag,
    lit,
    rank,
    sequence,
    try_divide,
    weekday,
)

from starmart.functions.periods import period_of
from starmart.functions.values import all_not_null
from starmart.functions.wallclock import hour_start
from starmart.operators.reshape import explode_variants
from starmart.schema import DROPOFF, PERIOD, PICKUP
from starmart.sources.lookup import with_zone_attributes
from starmart.storage import checkpoint_frame


def rank_weekly_hours(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Count pickups by borough, weekday and hour, with their share and rank within the borough."""
    zone_counts = (
        trips.where(all_not_null(PICKUP))
        .groupBy(
            "PULocationID",
            weekday(PICKUP).alias("pickup_weekday"),
            hour(PICKUP).alias("pickup_hour"),
        )
        .count()
    )
    window = Window.partitionBy("pickup_borough")
    return (
        with_zone_attributes(
            zone_counts, zones, "PULocationID", pickup_borough="Borough"
        )
        .groupBy("pickup_borough", "pickup_weekday", "pickup_hour")
        .agg(F.sum("count").alias("trip_count"))
        .withColumn(
            "borough_share", col("trip_count") / F.sum("trip_count").over(window)
        )
        .withColumn("busy_rank", rank().over(window.orderBy(desc("trip_count"))))
    )


def compute_rolling_pickups(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Return zero-filled daily pickups per lookup zone, with 7-day totals and weekly growth.

    Pickups outside their source month are excluded so outlier dates cannot extend the date range.
    """
    pickup_date = col(PICKUP).cast("date")
    daily_counts = checkpoint_frame(
        trips.where(period_of(pickup_date) == col(PERIOD))
        .groupBy(
            col("PULocationID").alias("LocationID"), pickup_date.alias("pickup_date")
        )
        .agg(count("*").alias("trip_count"))
        .join(zones, "LocationID", "semi")
    )
    date_bounds = daily_counts.agg(F.min("pickup_date"), F.max("pickup_date")).first()
    date_spine = sequence(*(lit(bound).cast("date") for bound in date_bounds))
    window = Window.partitionBy("LocationID").orderBy("pickup_date")
    return (
        zones.select("LocationID", explode(date_spine).alias("pickup_date"))
        .join(daily_counts, ["LocationID", "pickup_date"], "left")
        .fillna(0, "trip_count")
        .withColumn("week_trips", F.sum("trip_count").over(window.rowsBetween(-6, 0)))
        .withColumn(
            "week_growth", try_divide("week_trips", lag("week_trips", 7).over(window))
        )
    )


def compute_net_zone_flows(trips: DataFrame) -> DataFrame:
    """Count hourly departures and arrivals per zone, with cumulative net inflow since midnight."""
    events = explode_variants(
        {
            "location_id": col("PULocationID"),
            "time": col(PICKUP),
            "arrives": lit(False),
        },
        {
            "location_id": col("DOLocationID"),
            "time": col(DROPOFF),
            "arrives": lit(True),
        },
    )
    window = Window.partitionBy("location_id", col("hour_start").cast("date")).orderBy(
        "hour_start"
    )
    return (
        trips.select(events)
        .where(all_not_null("location_id", "time"))
        .groupBy("location_id", hour_start(col("time")).alias("hour_start"))
        .agg(
            count_if(~col("arrives")).alias("departures"),
            count_if("arrives").alias("arrivals"),
        )
        .withColumn(
            "day_balance", F.sum(col("arrivals") - col("departures")).over(window)
        )
    )
