"""Trip record columns and input table schemas."""

from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

PICKUP = "tpep_pickup_datetime"
DROPOFF = "tpep_dropoff_datetime"
PICKUP_POINT = ("pickup_latitude", "pickup_longitude")
DROPOFF_POINT = ("dropoff_latitude", "dropoff_longitude")

# Natural key of a ride, independent of the ids assigned to its records.
RIDE_KEY = ("vendorid", PICKUP, DROPOFF, "pickup_longitude", "pickup_latitude")

# Passenger charges in USD; total_amount should equal their sum.
CHARGES = (
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "improvement_surcharge",
)
AMOUNTS = (*CHARGES, "total_amount")

# The 19 fields of a trip record, in raw file order. Timestamps are wall-clock times.
TRIP_RECORD = StructType(
    [
        StructField("vendorid", IntegerType()),
        StructField(PICKUP, TimestampNTZType()),
        StructField(DROPOFF, TimestampNTZType()),
        StructField("passenger_count", IntegerType()),
        StructField("trip_distance", DoubleType()),
        StructField("pickup_longitude", DoubleType()),
        StructField("pickup_latitude", DoubleType()),
        StructField("ratecodeid", IntegerType()),
        StructField("store_and_fwd_flag", StringType()),
        StructField("dropoff_longitude", DoubleType()),
        StructField("dropoff_latitude", DoubleType()),
        StructField("payment_type", IntegerType()),
        *(StructField(name, DoubleType()) for name in AMOUNTS),
    ]
)
TRIP_COLUMNS = tuple(TRIP_RECORD.names)

TRIPS = StructType([StructField("trip_id", LongType()), *TRIP_RECORD])

TRIP_FEED = StructType(
    [
        StructField("record_id", LongType()),
        StructField("arrived_at", TimestampNTZType()),
        *TRIP_RECORD,
    ]
)

TRIP_CORRECTIONS = StructType(
    [
        StructField("correction_id", LongType()),
        StructField("trip_id", LongType()),
        StructField("corrected_at", TimestampNTZType()),
        *TRIP_RECORD,
    ]
)

# Sort order for a trip's corrections; the latest takes precedence.
CORRECTION_ORDER = ("corrected_at", "correction_id")

TRIP_LINES = StructType(
    [
        StructField("line_id", LongType()),
        StructField("file_id", LongType()),
        StructField("line_text", StringType()),
    ]
)

TRIP_FILES = StructType(
    [
        StructField("file_id", LongType()),
        StructField("file_name", StringType()),
        StructField("landed_at", TimestampNTZType()),
    ]
)
