"""Column names, schemas and code labels for the trip feed."""

from pyspark.sql.types import (
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

PERIOD = "source_period"
POSITION = "source_pos"
PICKUP = "tpep_pickup_datetime"
DROPOFF = "tpep_dropoff_datetime"
ROUTE = ("PULocationID", "DOLocationID")

# The columns of a monthly trip file, in file order.
TRIP_SCHEMA = StructType(
    [
        StructField("VendorID", LongType()),
        StructField(PICKUP, TimestampNTZType()),
        StructField(DROPOFF, TimestampNTZType()),
        StructField("passenger_count", LongType()),
        StructField("trip_distance", DoubleType()),
        StructField("RatecodeID", LongType()),
        StructField("store_and_fwd_flag", StringType()),
        StructField("PULocationID", LongType()),
        StructField("DOLocationID", LongType()),
        StructField("payment_type", LongType()),
        StructField("fare_amount", DoubleType()),
        StructField("extra", DoubleType()),
        StructField("mta_tax", DoubleType()),
        StructField("tip_amount", DoubleType()),
        StructField("tolls_amount", DoubleType()),
        StructField("improvement_surcharge", DoubleType()),
        StructField("total_amount", DoubleType()),
        StructField("congestion_surcharge", DoubleType()),
        StructField("Airport_fee", DoubleType()),
    ]
)
TRIP_COLUMNS = tuple(TRIP_SCHEMA.names)

# A raw record is a trip row plus its source month and its row position in the source file.
RAW_SCHEMA = StructType(
    [StructField(PERIOD, StringType()), StructField(POSITION, LongType()), *TRIP_SCHEMA]
)

# The eight charges that should sum to total_amount.
CHARGES = (
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "improvement_surcharge",
    "congestion_surcharge",
    "Airport_fee",
)

ZONE_ATTRIBUTES = ("Borough", "Zone", "service_zone")
ZONE_SCHEMA = StructType(
    [
        StructField("LocationID", LongType()),
        *(StructField(n, StringType()) for n in ZONE_ATTRIBUTES),
    ]
)

# Strings treated as null in the lookup table.
NULL_TOKENS = ("NA", "N/A", "")

# NULL_TOKENS plus the null markers that spreadsheets, databases and number formatters write to CSV.
WIDE_NULL_TOKENS = (
    *NULL_TOKENS,
    "n/a",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

# The service_zone value that identifies an airport.
AIRPORT_SERVICE_ZONE = "Airfield"

# Labels for the rate codes in RatecodeID.
RATE_CODE_NAMES = {
    1: "Standard rate",
    2: "JFK",
    3: "Newark",
    4: "Nassau or Westchester",
    5: "Negotiated fare",
    6: "Group ride",
    99: "Unknown",
}
TARIFF_CODES = (1, 2, 3, 4, 5, 6)
AIRPORT_RATE_CODES = (2, 3)

# Labels for the payment codes in payment_type.
PAYMENT_TYPE_NAMES = {
    0: "Unknown",
    1: "Credit card",
    2: "Cash",
    3: "No charge",
    4: "Dispute",
    5: "Unknown",
    6: "Voided trip",
}
CARD_PAYMENT = 1
