"""Fleet utilization reports that compare trips close together in time.

To avoid self-joins, events are aggregated by timestamp and then processed in time order, with the
work partitioned into short time buckets.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count_if,
    explode,
    lit,
    pmod,
    sequence,
    shiftright,
    struct,
    when,
)

from starmart.functions.values import all_not_null
from starmart.functions.wallclock import (
    MICROS_PER_HOUR,
    MICROS_PER_SECOND,
    timestamp_from_day_micros,
    day_start,
    epoch_micros,
    micros_of_day,
    time_bucket,
)
from starmart.operators.reshape import explode_variants
from starmart.operators.running import running
from starmart.schema import DROPOFF, PICKUP, ROUTE

# Daily running sums are computed in blocks of 2**28 microseconds (about 4.5 minutes).
_DAY_BLOCK_BITS = (28,)

# Time bucket width for shareable trips, as a multiple of the maximum gap between two pickups.
_GAPS_PER_TIME_BUCKET = 12


def find_daily_peaks(trips: DataFrame) -> DataFrame:
    """Return each date's peak trip concurrency, earliest peak time and active trip count.

    Trips with a non-positive duration or one over 24 hours are excluded. Trips that span midnight
    are split at 00:00 so that each date can be computed independently.
    """
    pickup, dropoff = col(PICKUP), col(DROPOFF)
    midnight = day_start(dropoff)
    spans_midnight = (pickup < midnight) & (midnight < dropoff)
    events = explode_variants(
        {"time": pickup, "change": lit(1)},
        {"time": when(spans_midnight, midnight), "change": lit(1)},
        {"time": when(dropoff != midnight, dropoff), "change": lit(-1)},
    )
    deltas = (
        trips.where((pickup < dropoff) & (dropoff - pickup <= lit(timedelta(hours=24))))
        .select(events)
        .where(all_not_null("time"))
        .groupBy("time")
        .agg(
            F.sum("change").alias("under_way"),
            count_if(col("change") > 0).alias("starts"),
        )
        .withColumn("calendar_date", col("time").cast("date"))
        .withColumn("micros", micros_of_day(col("time")))
    )
    concurrency = running(
        deltas, ["calendar_date"], ["micros"], "under_way", F.sum, _DAY_BLOCK_BITS
    )
    peak = F.max(struct("under_way", (-col("micros")).alias("earliness")))
    # max() on a struct requires a sort, so first reduce each concurrency level to its earliest time.
    return (
        concurrency.groupBy("calendar_date", "under_way")
        .agg(F.min("micros").alias("micros"), F.sum("starts").alias("starts"))
        .groupBy("calendar_date")
        .agg(
            peak["under_way"].alias("peak_trips"),
            timestamp_from_day_micros(col("calendar_date"), -peak["earliness"]).alias(
                "peak_at"
            ),
            F.sum("starts").alias("active_trips"),
        )
    )


def measure_waits(trips: DataFrame, max_wait_seconds: int = 3_600) -> DataFrame:
    """Compute the mean wait from a dropoff to the zone's next pickup, by zone and hour of day.

    A dropoff is served if a pickup occurs strictly after it and within ``max_wait_seconds``. Events
    are grouped into time buckets of that width, and pickups are replicated to the previous bucket.
    """
    max_wait_micros = max_wait_seconds * MICROS_PER_SECOND
    events = explode_variants(
        {"zone": col("PULocationID"), "time": col(PICKUP), "is_pickup": lit(True)},
        {"zone": col("DOLocationID"), "time": col(DROPOFF), "is_pickup": lit(False)},
    )
    ts = col("at")
    is_pickup = col("is_pickup")
    dropoffs = col("dropoffs")
    event_bucket = time_bucket(ts, max_wait_micros)
    target_buckets = sequence(event_bucket - is_pickup.cast("int"), event_bucket)
    bucketed_events = (
        trips.select(events)
        .where(all_not_null("zone", "time"))
        .groupBy("zone", "time")
        .agg(
            count_if(~is_pickup).alias("dropoffs"),
            bool_or(is_pickup).alias("is_pickup"),
        )
        .withColumn("at", epoch_micros(col("time")))
        .withColumn("stretch", explode(target_buckets))
    )
    lookahead_window = (
        Window.partitionBy("stretch", "zone")
        .orderBy(ts.desc())
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    served_dropoffs = when(col("wait") <= max_wait_micros, dropoffs)
    return (
        bucketed_events.withColumn(
            "wait", F.min(when(is_pickup, ts)).over(lookahead_window) - ts
        )
        .where((dropoffs > 0) & (col("stretch") == event_bucket))
        .groupBy(
            col("zone").alias("DOLocationID"),
            pmod(time_bucket(ts, MICROS_PER_HOUR), lit(24))
            .cast("int")
            .alias("dropoff_hour"),
        )
        .agg(
            F.sum(dropoffs).alias("dropoffs"),
            coalesce(F.sum(served_dropoffs), lit(0)).alias("served"),
            (
                F.sum(col("wait") / MICROS_PER_SECOND * served_dropoffs)
                / F.sum(served_dropoffs)
            ).alias("mean_wait_seconds"),
        )
    )


def count_shareable_trips(trips: DataFrame, gap_seconds: int = 300) -> DataFrame:
    """Count paid single-rider trips that start within ``gap_seconds`` of another, by route.

    Pairs are counted without materializing them: the number of earlier matches is the difference
    of two running sums. Pickups near a time bucket boundary are replicated to the adjacent bucket.
    """
    gap = gap_seconds * MICROS_PER_SECOND
    bucket_width = _GAPS_PER_TIME_BUCKET * max(gap, MICROS_PER_SECOND)
    ts, pickups = col("at"), col("count")
    buckets = sequence(
        time_bucket(ts - gap, bucket_width), time_bucket(ts + gap, bucket_width)
    )
    bucketed_pickups = (
        trips.where((col("passenger_count") == 1) & (col("total_amount") > 0))
        .where(all_not_null(*ROUTE, PICKUP))
        .groupBy(*ROUTE, PICKUP)
        .count()
        .withColumn("at", epoch_micros(col(PICKUP)))
        .withColumn("stretch", explode(buckets))
    )

    def count_up_to(offset: int):
        window = Window.partitionBy("stretch", *ROUTE).orderBy(ts)
        total = F.sum(pickups).over(
            window.rangeBetween(Window.unboundedPreceding, offset)
        )
        return coalesce(total, lit(0))

    before_range = count_up_to(-gap - 1)
    pair_count = pickups * col("earlier") + shiftright(pickups * (pickups - 1), 1)
    return (
        bucketed_pickups.withColumns(
            {
                "earlier": count_up_to(-1) - before_range,
                "in_reach": count_up_to(gap) - before_range,
            }
        )
        .where(col("stretch") == time_bucket(ts, bucket_width))
        .groupBy(*ROUTE)
        .agg(
            F.sum(pickups).alias("solo_trips"),
            F.sum(pair_count).alias("pair_count"),
            F.sum(when(col("in_reach") > 1, pickups).otherwise(0)).alias(
                "shareable_count"
            ),
        )
    )
