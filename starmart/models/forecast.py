"""Forecast one week of hourly pickups per zone."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    datediff,
    explode,
    floor,
    lit,
    make_dt_interval,
    sequence,
    transform,
    try_divide,
    weekday,
)

from starmart.functions.periods import period_of
from starmart.functions.wallclock import day_start, hour_start
from starmart.schema import PERIOD, PICKUP
from starmart.storage import checkpoint_frame

_HOURS_PER_WEEK = 168

# Per-week exponential decay applied to history when estimating a zone's demand level.
_WEEKLY_DECAY = 0.5

# Pseudocounts that shrink low-volume zones toward the citywide daily and weekly seasonality.
_DAY_PRIOR = 10
_WEEK_PRIOR = 100


def forecast_week(trips: DataFrame, zones: DataFrame, start: date) -> DataFrame:
    """Return forecast and actual pickups for each of ``zones`` over the 168 hours from ``start``.

    A zone's recent demand level is distributed over the week using citywide seasonality. This is
    adjusted toward the zone's own hour-of-day and then hour-of-week profile, with less shrinkage
    the more pickups the zone has.

    Training uses only pickups before ``start`` that fall in their source file's month. This
    excludes out-of-period dates and treats the days of an unpublished month as missing, not zero.
    """
    hour = col("hour_start")
    hourly = checkpoint_frame(
        trips.groupBy(
            col("PULocationID").alias("LocationID"),
            hour_start(col(PICKUP)).alias("hour_start"),
            PERIOD,
        ).agg(count("*").alias("pickups"))
    )
    is_history = hour < day_start(lit(start))
    history = _with_time_features(
        hourly.where(is_history & (period_of(hour) == col(PERIOD)))
    )
    actuals = (
        hourly.where(~is_history)
        .groupBy("LocationID", hour)
        .agg(F.sum("pickups").alias("seen"))
    )
    return (
        _with_forecast(
            _with_time_features(_build_zone_hour_grid(zones, start)), history, start
        )
        .join(actuals, ["LocationID", "hour_start"], "left")
        .select(
            "LocationID",
            hour,
            coalesce("seen", lit(0)).alias("actual_pickups"),
            coalesce("forecast", lit(0.0)).alias("forecast_pickups"),
        )
    )


def _build_zone_hour_grid(zones: DataFrame, start: date) -> DataFrame:
    offsets = sequence(lit(0), lit(_HOURS_PER_WEEK - 1))
    hours = transform(
        offsets, lambda n: day_start(lit(start)) + make_dt_interval(hours=n)
    )
    return zones.select("LocationID", explode(hours).alias("hour_start"))


def _with_time_features(df: DataFrame) -> DataFrame:
    start = col("hour_start")
    time_features = {
        "day": start.cast("date"),
        "weekday": weekday(start),
        "hour": F.hour(start),
    }
    return df.withColumns(time_features)


def _with_forecast(grid: DataFrame, history: DataFrame, start: date) -> DataFrame:
    """Add a ``forecast`` column to the zone-hour grid; it is null where there is no history."""
    pickups = F.sum("pickups")
    recency_weight = F.pow(_WEEKLY_DECAY, floor((datediff(lit(start), "day") - 1) / 7))
    daily = history.groupBy("day", "weekday").agg(pickups.alias("pickups"))
    day_count, weighted_days, city_pickups = daily.agg(
        count("*"), F.sum(recency_weight), pickups
    ).first()

    daily_level = try_divide(F.sum(col("pickups") * recency_weight), lit(weighted_days))
    aggs_by_keys = {
        ("LocationID",): [daily_level.alias("daily_level"), pickups.alias("in_zone")],
        ("LocationID", "hour"): [pickups.alias("in_zone_hour")],
        ("LocationID", "weekday", "hour"): [pickups.alias("in_zone_week_hour")],
        ("hour",): [(pickups / lit(city_pickups)).alias("hour_share")],
        ("weekday", "hour"): [(pickups / lit(city_pickups)).alias("week_hour_share")],
    }
    for keys, agg_exprs in aggs_by_keys.items():
        grid = grid.join(history.groupBy(*keys).agg(*agg_exprs), list(keys), "left")
    grid = grid.join(
        daily.groupBy("weekday").agg(count("*").alias("days")), "weekday", "left"
    )

    share = col("week_hour_share") * _smoothed_ratio(
        "in_zone_hour", col("hour_share"), _DAY_PRIOR
    )
    share = share * _smoothed_ratio("in_zone_week_hour", share, _WEEK_PRIOR)
    # The share covers the full history, where this weekday may not be exactly 1/7 of the days.
    return grid.withColumn(
        "forecast", col("daily_level") * share * day_count / col("days")
    )


def _smoothed_ratio(observed_col: str, expected_share: Column, prior: int) -> Column:
    """Return a zone's observed-to-expected pickup ratio, shrunk toward 1 for small counts."""
    return (coalesce(observed_col, lit(0)) + prior) / (
        col("in_zone") * expected_share + prior
    )
