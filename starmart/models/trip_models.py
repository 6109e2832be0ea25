"""Trip-level models for fare, duration, tip probability and rate code.

Each function trains on the months before ``period``, saves its model to ``path``, and scores
the trips in ``period`` with the saved model.
"""

import math
from datetime import timedelta

from pyspark.ml.classification import DecisionTreeClassifier, LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat_ws,
    exp,
    floor,
    hour,
    lit,
    log,
    rint,
    sqrt,
    try_divide,
    weekday,
    when,
)

from starmart.functions.values import positive_up_to
from starmart.functions.wallclock import elapsed_seconds
from starmart.models.training import (
    ModelSpec,
    clamp,
    signed_log_bucket,
    with_zone_features,
)
from starmart.schema import (
    AIRPORT_SERVICE_ZONE,
    CARD_PAYMENT,
    DROPOFF,
    PERIOD,
    PICKUP,
    POSITION,
    ROUTE,
    TARIFF_CODES,
)

# Trips beyond these limits are meter faults and are excluded from regression training and scoring.
MAX_TRIP_MILES = 100
MAX_TRIP_SECONDS = 10_800
MAX_FARE = 200


def predict_fares(
    trips: DataFrame, zones: DataFrame, period: str, path: str
) -> DataFrame:
    """Predict each trip's fare from its distance, duration and rate code.

    A metered fare is a base charge plus per-mile and per-minute rates, so the model is linear in
    those terms, with interaction terms for each rate code. Trips without a valid rate code use
    airport pickup and dropoff interactions instead.
    """
    duration = col(DROPOFF) - col(PICKUP)
    eligible = trips.where(
        positive_up_to("fare_amount", MAX_FARE)
        & positive_up_to("trip_distance", MAX_TRIP_MILES)
        & duration.between(
            lit(timedelta(seconds=1)), lit(timedelta(seconds=MAX_TRIP_SECONDS))
        )
    )
    rate_code = col("RatecodeID")
    is_unknown_rate = rate_code.isNull() | ~rate_code.isin(*TARIFF_CODES)
    groups = {
        **{f"tariff_{code}": rate_code == code for code in TARIFF_CODES[1:]},
        **{
            f"{role}_airport": is_unknown_rate & _at_airport(role)
            for role in ("pickup", "dropoff")
        },
    }
    meter_features = {
        "miles": col("trip_distance"),
        "minutes": rint(_duration_seconds() / 15) / 4,
    }
    interactions = {
        f"{group}_{name}": when(condition, value).otherwise(0.0)
        for group, condition in groups.items()
        for name, value in {"base": lit(1.0), **meter_features}.items()
    }
    spec = ModelSpec(
        LinearRegression(solver="normal", regParam=0.01),
        label=col("fare_amount"),
        numbers={**meter_features, **interactions},
    )
    predicted = clamp(col("prediction"), 0, MAX_FARE)
    return spec.score_month(with_zone_features(eligible, zones), period, path).select(
        PERIOD, POSITION, "fare_amount", predicted.alias("predicted_fare")
    )


def predict_durations(
    trips: DataFrame, zones: DataFrame, period: str, path: str
) -> DataFrame:
    """Predict trip duration from features known at pickup time.

    Traffic has a multiplicative effect on duration, so the regression target is log duration.
    """
    eligible = trips.withColumn("duration_seconds", _duration_seconds()).where(
        positive_up_to("duration_seconds", MAX_TRIP_SECONDS)
        & positive_up_to("trip_distance", MAX_TRIP_MILES)
    )
    log_miles = signed_log_bucket(col("trip_distance"), step=0.05)
    spec = ModelSpec(
        LinearRegression(solver="normal", regParam=0.001),
        label=log("duration_seconds"),
        numbers={"log_miles": log_miles, "root_log_miles": sqrt(log_miles)},
        categories={
            "hour": hour(PICKUP),
            "weekday": weekday(PICKUP),
            "from_borough": col("pickup_borough"),
            "to_borough": col("dropoff_borough"),
            "services": concat_ws(">", "pickup_service", "dropoff_service"),
        },
    )
    predicted = exp(clamp(col("prediction"), 0, math.log(MAX_TRIP_SECONDS)))
    return spec.score_month(with_zone_features(eligible, zones), period, path).select(
        PERIOD, POSITION, "duration_seconds", predicted.alias("predicted_seconds")
    )


def predict_card_tips(
    trips: DataFrame, zones: DataFrame, period: str, path: str, most_passes: int = 200
) -> DataFrame:
    """Predict the tip probability for card-paid trips. Tip and total amounts are not features.

    Raises ``ConvergenceError`` if the model has not converged after ``most_passes`` iterations.
    """
    eligible = trips.where(
        (col("payment_type") == CARD_PAYMENT)
        & (col("fare_amount") > 0)
        & (col("tip_amount") >= 0)
    ).withColumn("tipped", col("tip_amount") > 0)
    spec = ModelSpec(
        LogisticRegression(
            family="binomial", regParam=0.02, maxIter=most_passes, tol=1e-4
        ),
        label=col("tipped"),
        numbers={
            "log_fare": signed_log_bucket(
                clamp(col("fare_amount"), 0, MAX_FARE), step=0.2
            ),
            "log_miles": signed_log_bucket(
                clamp(col("trip_distance"), 0, MAX_TRIP_MILES), step=0.2
            ),
        },
        categories={
            "vendor": col("VendorID"),
            "tariff": col("RatecodeID"),
            "day_part": floor(hour(PICKUP) / 6),
            "from_service": col("pickup_service"),
            "to_service": col("dropoff_service"),
        },
    )
    probability = vector_to_array(col("probability"))[1]
    return spec.score_month(with_zone_features(eligible, zones), period, path).select(
        PERIOD, POSITION, "tipped", probability.alias("tip_probability")
    )


def predict_rate_codes(
    trips: DataFrame, zones: DataFrame, period: str, path: str
) -> DataFrame:
    """Predict the most likely rate code for every trip, regardless of its recorded code.

    Rate codes follow rules on locations and charges, which a decision tree can learn from the data.
    """
    amount_cols = (
        "fare_amount",
        "extra",
        "mta_tax",
        "tolls_amount",
        "Airport_fee",
        "trip_distance",
    )
    amount_features = {
        **{f"size_of_{name}": col(name) for name in amount_cols},
        "fare_per_mile": try_divide("fare_amount", "trip_distance"),
    }
    # Encode airports separately, since binning all zone IDs would merge them with adjacent IDs.
    airport_features = {
        f"{role}_airport": clamp(when(_at_airport(role), col(key)), -1, 1e6)
        for role, key in zip(("pickup", "dropoff"), ROUTE)
    }
    spec = ModelSpec(
        DecisionTreeClassifier(maxDepth=7, maxBins=128, seed=1),
        label=col("RatecodeID"),
        numbers={
            **{
                name: signed_log_bucket(clamp(value, -1e6, 1e6), 0.05)
                for name, value in amount_features.items()
            },
            **airport_features,
            "destination": clamp(col("DOLocationID"), -1, 1e6),
        },
    )
    enriched_trips = with_zone_features(trips, zones)
    has_valid_rate_code = col("RatecodeID").isin(*TARIFF_CODES)
    spec.train(enriched_trips.where((col(PERIOD) < period) & has_valid_rate_code), path)
    return spec.score(enriched_trips.where(col(PERIOD) == period), path).select(
        PERIOD,
        POSITION,
        "RatecodeID",
        col("prediction").cast("long").alias("predicted_code"),
    )


def _duration_seconds() -> Column:
    return elapsed_seconds(col(PICKUP), col(DROPOFF))


def _at_airport(role: str) -> Column:
    return col(f"{role}_service") == AIRPORT_SERVICE_ZONE
