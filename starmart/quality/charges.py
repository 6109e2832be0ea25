"""Billing checks: mismatched totals, reversals and per-route fare outliers."""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct, when

from starmart.functions.money import MAX_AMOUNT, to_cents
from starmart.functions.values import positive_up_to, all_not_null
from starmart.operators.dedup import keep_first
from starmart.operators.joins import lookup_join
from starmart.operators.quantiles import exact_quantiles
from starmart.operators.running import number_rows
from starmart.schema import CHARGES, DROPOFF, PERIOD, PICKUP, POSITION, ROUTE
from starmart.storage import checkpoint_frame


def find_total_mismatches(records: DataFrame) -> DataFrame:
    """Count mismatched trips by month, vendor and difference in cents (total minus charges)."""
    diff_cents = to_cents("total_amount") - sum(to_cents(charge) for charge in CHARGES)
    return (
        keep_first(records.where(diff_cents != 0), POSITION)
        .groupBy(PERIOD, "VendorID", diff_cents.alias("gap_cents"))
        .agg(count("*").alias("trip_count"), F.min(POSITION).alias("first_pos"))
    )


def match_reversals(records: DataFrame) -> DataFrame:
    """Match each trip with a negative total to the charge it reverses, if one is still unmatched.

    A pair has the same month, vendor, timestamps and route, and opposite totals. Within a group,
    the k-th reversal in file order matches the k-th charge. Rides with no reversal are filtered
    out before deduplication and ranking.
    """
    total = col("total_amount")
    ride_key = struct(
        PERIOD, "VendorID", PICKUP, DROPOFF, *ROUTE, F.abs(total).alias("amount")
    )
    keyed = records.withColumns({"ride": ride_key, "is_reversal": total < 0})
    reversed_rides = checkpoint_frame(
        keyed.where("is_reversal").select("ride").distinct()
    )
    candidates = keep_first(
        lookup_join(keyed, reversed_rides, ["ride"], "semi"), POSITION
    )
    group_cols = ["ride", "is_reversal"]
    return (
        number_rows(
            checkpoint_frame(candidates.select(*group_cols, POSITION)),
            group_cols,
            [POSITION],
            "turn",
        )
        .groupBy("ride", "turn")
        .agg(
            F.min(when(col("is_reversal"), col(POSITION))).alias("reversal_pos"),
            F.min(when(~col("is_reversal"), col(POSITION))).alias("charge_pos"),
        )
        .where(all_not_null("reversal_pos"))
        .select(
            f"ride.{PERIOD}",
            "reversal_pos",
            "charge_pos",
            (-col("ride.amount")).alias("total_amount"),
        )
    )


def find_fare_outliers(
    records: DataFrame, min_trips: int = 8, iqr_multiplier: int = 3
) -> DataFrame:
    """Return trips with a fare more than ``iqr_multiplier`` IQRs outside their route's Q1-Q3 range.

    Routes with fewer than ``min_trips`` positive fares are skipped. Duplicates have the same fare,
    so the second pass filters raw records and deduplicates only the outliers.
    """
    valid_fares = records.where(
        all_not_null(*ROUTE) & positive_up_to("fare_amount", MAX_AMOUNT)
    ).withColumn("fare_cents", to_cents("fare_amount"))
    quartiles = exact_quantiles(
        keep_first(valid_fares, POSITION),
        ROUTE,
        "fare_cents",
        {"q1_cents": Fraction(1, 4), "q3_cents": Fraction(3, 4)},
        count="trips",
    )
    route_stats = checkpoint_frame(
        quartiles.where(col("trips") >= min_trips).drop("trips")
    )
    fare = col("fare_cents")
    q1 = col("q1_cents")
    q3 = col("q3_cents")
    is_outlier = ~fare.between(
        q1 - iqr_multiplier * (q3 - q1), q3 + iqr_multiplier * (q3 - q1)
    )
    outliers = keep_first(
        lookup_join(valid_fares, route_stats, ROUTE, "inner", is_outlier), POSITION
    )
    return outliers.select(PERIOD, POSITION, *ROUTE, fare, q1, q3)
