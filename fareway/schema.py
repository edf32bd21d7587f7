"""Trip record schema and the fixed values the analyses depend on."""

from __future__ import annotations

from pyspark.sql import types as T

# The 14 meter-record fields, in file order. All nullable: meter feeds are dirty.
TRIP_SCHEMA = T.StructType(
    [
        T.StructField("medallion", T.StringType(), True),
        T.StructField("hack_license", T.StringType(), True),
        T.StructField("vendor_id", T.StringType(), True),
        T.StructField("rate_code", T.IntegerType(), True),
        T.StructField("store_and_fwd_flag", T.StringType(), True),
        T.StructField("pickup_datetime", T.TimestampType(), True),
        T.StructField("dropoff_datetime", T.TimestampType(), True),
        T.StructField("passenger_count", T.IntegerType(), True),
        T.StructField("trip_time_in_secs", T.IntegerType(), True),
        T.StructField("trip_distance", T.DoubleType(), True),
        T.StructField("pickup_longitude", T.DoubleType(), True),
        T.StructField("pickup_latitude", T.DoubleType(), True),
        T.StructField("dropoff_longitude", T.DoubleType(), True),
        T.StructField("dropoff_latitude", T.DoubleType(), True),
    ]
)

TRIP_COLUMNS: list[str] = [f.name for f in TRIP_SCHEMA.fields]

DOUBLE_COLUMNS: list[str] = [
    f.name for f in TRIP_SCHEMA.fields if isinstance(f.dataType, T.DoubleType)
]

# Tariff names by rate code, as printed on the meter tariff card.
RATE_NAMES: list[tuple[int, str]] = [
    (1, "Standard"),
    (2, "JFK"),
    (3, "Newark"),
    (4, "Nassau/Westchester"),
    (5, "Negotiated"),
    (6, "Group"),
]

# Valid rate codes, inclusive.
RATE_CODE_RANGE: tuple[int, int] = (1, 6)

# City bounding box in degrees, bounds inclusive.
CITY_BOX = {
    "lat_min": 40.49,
    "lat_max": 40.91,
    "lon_min": -74.25,
    "lon_max": -73.70,
}

# Evening rush: pickup hours 17, 18 and 19 (up to 19:59:59).
RUSH_HOURS: tuple[int, int] = (17, 19)

# Output folder names of the batch report, one per question.
REPORT_OUTPUTS: list[str] = [
    "q1_top_rush_hour_pickups",
    "q2_avg_stats_by_vendor",
    "q3_zero_trips_sample",
    "q4_distance_by_rate_type",
    "q5_top_3_trips_per_day",
    "q6_sliding_avg_distance",
]
