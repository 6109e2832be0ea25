"""Detect trips with individually plausible but inconsistent values, such as from faulty meters."""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    floor,
    greatest,
    hour,
    least,
    lit,
    log1p,
    signum,
    sqrt,
    struct,
    when,
)

from starmart.functions.values import fingerprint, all_not_null
from starmart.functions.wallclock import elapsed_seconds
from starmart.models.training import with_zone_features
from starmart.operators.joins import lookup_join
from starmart.operators.quantiles import exact_quantiles
from starmart.operators.reshape import explode_variants
from starmart.schema import DROPOFF, PERIOD, PICKUP, POSITION, ROUTE
from starmart.storage import checkpoint_frame, materialize

_BOROUGHS = ("pickup_borough", "dropoff_borough")

# Grouping keys that define each measure's peer groups, from most to least specific.
PEER_GROUPS = {
    "distance": (ROUTE, _BOROUGHS),
    "duration": (("distance_band", "day_part", "pickup_service"), ("distance_band",)),
    "fare": (("distance_band", "RatecodeID"), ("distance_band",)),
    "surcharges": (_BOROUGHS,),
    "tip": (("payment_type", "distance_band"),),
}

# Measures are log-scaled and multiplied by 100, so a difference of 10 is roughly a 10% change.
_MIN_SPREAD = 10
_BAND_WIDTH = 20


def score_anomalies(
    trips: DataFrame, zones: DataFrame, min_peers: int = 20
) -> DataFrame:
    """Compute each trip's non-negative ``anomaly_score`` and its top contributor, ``main_signal``.

    Each measure is compared with the most specific peer group of at least ``min_peers`` trips.
    Deviations are measured in interquartile ranges from the median, which is robust to outliers.
    The score is the Euclidean norm of those deviations. Missing measures contribute zero.
    """
    groups = {
        f"{measure}_peers_{level}": (measure, columns)
        for measure, groupings in PEER_GROUPS.items()
        for level, columns in enumerate(groupings)
    }
    trip_measures = materialize(
        with_zone_features(trips, zones)
        .withColumns(_log_scaled_measures())
        .withColumn("distance_band", floor(col("distance") / _BAND_WIDTH))
        .withColumn("day_part", floor(hour(PICKUP) / 6))
        .select(
            PERIOD,
            POSITION,
            *PEER_GROUPS,
            *(
                fingerprint(*columns).alias(group)
                for group, (_, columns) in groups.items()
            ),
        )
    )
    unpivot_expr = explode_variants(
        *(
            {"group": lit(group), "peers": col(group), "value": col(measure)}
            for group, (measure, _) in groups.items()
        )
    )
    peer_stats = checkpoint_frame(
        _peer_group_stats(
            trip_measures.select(unpivot_expr).where(all_not_null("value")), min_peers
        )
    )
    for group in groups:
        group_stats = (
            peer_stats.where(col("group") == group)
            .drop("group")
            .toDF(group, f"{group}_norm")
        )
        trip_measures = lookup_join(trip_measures, group_stats, [group])

    def scaled_deviation(measure: str) -> Column:
        stats = coalesce(
            *(f"{group}_norm" for group in groups if groups[group][0] == measure)
        )
        return coalesce(
            F.abs(col(measure) - stats["median"]) / stats["spread"], lit(0.0)
        )

    max_deviation = greatest(
        *(
            struct(col(name).alias("size"), lit(name).alias("name"))
            for name in PEER_GROUPS
        )
    )
    return trip_measures.withColumns(
        {name: scaled_deviation(name) for name in PEER_GROUPS}
    ).select(
        PERIOD,
        POSITION,
        sqrt(sum(col(name) ** 2 for name in PEER_GROUPS)).alias("anomaly_score"),
        when(max_deviation["size"] > 0, max_deviation["name"]).alias("main_signal"),
    )


def _log_scaled_measures() -> dict[str, Column]:
    fare = col("fare_amount")
    tip = col("tip_amount")
    raw_measures = {
        "distance": col("trip_distance"),
        "duration": elapsed_seconds(col(PICKUP), col(DROPOFF)) / 60,
        "fare": fare,
        "surcharges": col("total_amount") - fare - tip,
        "tip": tip,
    }
    # Reversals are accounting entries rather than faults, so score them as the original charge.
    sign = when(col("total_amount") < 0, -1).otherwise(1)
    raw_measures.update(
        {name: raw_measures[name] * sign for name in ("fare", "surcharges", "tip")}
    )
    return {
        name: (signum(value) * log1p(least(F.abs(value), lit(1e18))) * 100).try_cast(
            "long"
        )
        for name, value in raw_measures.items()
    }


def _peer_group_stats(observations: DataFrame, min_peers: int) -> DataFrame:
    quartiles = {
        "low": Fraction(1, 4),
        "median": Fraction(1, 2),
        "high": Fraction(3, 4),
    }
    spread = greatest(col("high") - col("low"), lit(_MIN_SPREAD))
    return (
        exact_quantiles(
            observations, ["group", "peers"], "value", quartiles, count="trips"
        )
        .where(col("trips") >= min_peers)
        .select(
            "group", "peers", struct("median", spread.alias("spread")).alias("norm")
        )
    )
