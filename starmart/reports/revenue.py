"""Revenue, remittance and tip reports."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    grouping_id,
    inline,
    lit,
    struct,
    when,
)

from starmart.functions.money import MAX_AMOUNT, to_cents
from starmart.functions.values import code_to_label, positive_up_to
from starmart.operators.dedup import keep_first
from starmart.operators.joins import lookup_join
from starmart.operators.reshape import explode_variants
from starmart.schema import (
    AIRPORT_RATE_CODES,
    AIRPORT_SERVICE_ZONE,
    CARD_PAYMENT,
    PAYMENT_TYPE_NAMES,
    PERIOD,
    PICKUP,
    POSITION,
    RATE_CODE_NAMES,
)
from starmart.sources.lookup import with_zone_attributes

# Charges that a vendor collects on behalf of third parties.
REMITTED_CHARGES = (
    "mta_tax",
    "tolls_amount",
    "improvement_surcharge",
    "congestion_surcharge",
    "Airport_fee",
)

# Lower bounds of the distance bands, in miles.
DISTANCE_BANDS = (0, 1, 2, 5, 10, 20)

# Maps each payment breakdown column to the payment codes it counts.
PAYMENT_GROUPS = {
    "card_trips": (CARD_PAYMENT,),
    "cash_trips": (2,),
    "no_charge_trips": (3,),
    "dispute_trips": (4,),
    "voided_trips": (6,),
    "unknown_trips": (0, 5),
}


def summarize_zone_days(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Return trip, passenger and revenue totals by pickup date and zone."""
    return with_pickup_zone_names(aggregate_zone_days(trips), zones)


def aggregate_zone_days(trips: DataFrame, *extra_keys: str) -> DataFrame:
    """Compute the additive measures of ``summarize_zone_days``, also grouped by ``extra_keys``."""
    return trips.groupBy(
        *extra_keys,
        col(PICKUP).cast("date").alias("pickup_date"),
        col("PULocationID").alias("pickup_location_id"),
    ).agg(
        count("*").alias("trip_count"),
        F.sum(coalesce("passenger_count", lit(0))).alias("passengers"),
        F.sum(to_cents("fare_amount")).alias("fare_cents"),
        F.sum(to_cents("tip_amount")).alias("tip_cents"),
        F.sum(to_cents("total_amount")).alias("total_cents"),
    )


def with_pickup_zone_names(daily_totals: DataFrame, zones: DataFrame) -> DataFrame:
    """Add the pickup borough and zone names between the key and measure columns."""
    keys = ("pickup_date", "pickup_location_id")
    attributes = {"pickup_location_borough": "Borough", "pickup_location_zone": "Zone"}
    enriched = with_zone_attributes(
        daily_totals, zones, "pickup_location_id", **attributes
    )
    return enriched.select(*keys, *attributes, *daily_totals.drop(*keys).columns)


def cube_revenue(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Build a cube of trips and revenue over month, pickup borough and payment label.

    ``rolled_up`` is the grouping id (bit values 4, 2 and 1, respectively), which distinguishes
    subtotals from actual nulls. Trips are pre-aggregated by id before the cube expands them.
    """
    totals = trips.groupBy(PERIOD, "PULocationID", "payment_type").agg(
        count("*").alias("trips"), F.sum(to_cents("total_amount")).alias("cents")
    )
    dimensions = [PERIOD, "pickup_borough", "payment_type_name"]
    return (
        with_zone_attributes(totals, zones, "PULocationID", pickup_borough="Borough")
        .withColumn(
            "payment_type_name", code_to_label(col("payment_type"), PAYMENT_TYPE_NAMES)
        )
        .cube(*dimensions)
        .agg(
            grouping_id().cast("int").alias("rolled_up"),
            F.sum("trips").alias("trip_count"),
            F.sum("cents").alias("total_cents"),
        )
        .select("rolled_up", *dimensions, "trip_count", "total_cents")
    )


def sum_remittances(trips: DataFrame) -> DataFrame:
    """Sum collected and refunded amounts by month, vendor and remitted charge."""

    def aggregate_charge(charge: str):
        amount = to_cents(charge)
        return struct(
            lit(charge).alias("charge_name"),
            count_if(amount > 0).alias("charged_trips"),
            count_if(col(charge).isNull()).alias("missing_trips"),
            F.sum(greatest(amount, lit(0))).alias("collected_cents"),
            F.sum(greatest(-amount, lit(0))).alias("refunded_cents"),
        )

    return (
        trips.groupBy(PERIOD, "VendorID")
        .agg(array(*map(aggregate_charge, REMITTED_CHARGES)).alias("charges"))
        .select(PERIOD, "VendorID", inline("charges"))
        .withColumn("net_cents", col("collected_cents") - col("refunded_cents"))
    )


def count_airport_trips(records: DataFrame, zones: DataFrame) -> DataFrame:
    """Return monthly trips and revenue ``from`` and ``to`` each airport.

    Takes raw records so that only those starting or ending at an airport need deduplication.
    """
    airports = zones.where(col("service_zone") == AIRPORT_SERVICE_ZONE).select(
        col("LocationID").alias("airport_id")
    )
    endpoints = explode_variants(
        {"airport_id": col("PULocationID"), "direction": lit("from")},
        {"airport_id": col("DOLocationID"), "direction": lit("to")},
    )
    airport_records = lookup_join(
        records.select("*", endpoints), airports, ["airport_id"], "semi"
    )
    return (
        keep_first(airport_records, POSITION)
        .groupBy(PERIOD, "airport_id", "direction")
        .agg(
            count("*").alias("trip_count"),
            count_if(col("RatecodeID").isin(*AIRPORT_RATE_CODES)).alias(
                "airport_rate_trips"
            ),
            F.sum(to_cents("Airport_fee")).alias("fee_cents"),
            F.sum(to_cents("total_amount")).alias("total_cents"),
        )
    )


def compare_fares_per_mile(trips: DataFrame) -> DataFrame:
    """Compute mean fare and fare per mile by rate code and distance band.

    Only trips whose fare and distance are positive and within ``MAX_AMOUNT`` are included.
    """
    distance = col("trip_distance")
    band = coalesce(
        *(when(distance >= bound, bound) for bound in reversed(DISTANCE_BANDS))
    )
    return (
        trips.where(positive_up_to("fare_amount", MAX_AMOUNT))
        .where(positive_up_to("trip_distance", MAX_AMOUNT))
        .groupBy(col("RatecodeID").alias("rate_code_id"), band.alias("distance_band"))
        .agg(
            code_to_label(col("RatecodeID"), RATE_CODE_NAMES).alias("rate_code_name"),
            count("*").alias("trip_count"),
            avg("fare_amount").alias("mean_fare"),
            (F.sum("fare_amount") / F.sum(distance)).alias("fare_per_mile"),
        )
    )


def compare_payments_and_tips(trips: DataFrame) -> DataFrame:
    """Return the payment type breakdown and card tip metrics for each pickup zone.

    Tip metrics include only card trips with a positive fare, because cash tips are not recorded.
    """
    payment = col("payment_type")
    fare = to_cents("fare_amount")
    tip = to_cents("tip_amount")
    is_tip_eligible = (payment == CARD_PAYMENT) & (fare > 0)
    return trips.groupBy("PULocationID").agg(
        *(
            count_if(payment.isin(*codes)).alias(name)
            for name, codes in PAYMENT_GROUPS.items()
        ),
        count_if(payment.isNull() | ~payment.isin(*PAYMENT_TYPE_NAMES)).alias(
            "unlabelled_trips"
        ),
        count_if(is_tip_eligible & (tip > 0)).alias("tipped_trips"),
        (F.sum(when(is_tip_eligible, tip)) / F.sum(when(is_tip_eligible, fare))).alias(
            "tip_rate"
        ),
    )
