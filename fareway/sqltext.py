"""SQL fragments shared by the expected-result queries that check the DataFrame code.

The expected-result queries are plain SQL over views named like the tables
(``trips``, ``rate_codes``, ``excluded_drivers``, ``trip_feed_lines``) and
are written for DuckDB, an engine independent of Spark.
"""

from __future__ import annotations

from fareway.schema import CITY_BOX, TRIP_COLUMNS

# UTC wall-clock of the pickup instant.
PICKUP_UTC = "timezone('UTC', pickup_datetime)"

# Trip columns joined by commas, in schema order.
TRIP_COLUMN_LIST = ", ".join(TRIP_COLUMNS)


def spark_round(x: str, places: int = 2) -> str:
    """Half-up rounding of a double's shortest decimal text, as Spark's ``round``."""
    return (
        f"(CASE WHEN isnan({x}) OR isinf({x}) THEN {x} "
        f"ELSE CAST(round(CAST(CAST({x} AS VARCHAR) AS DECIMAL(38,18)), {places}) AS DOUBLE) END)"
    )


COMPLETE_SQL = " AND ".join(
    [f"{c} IS NOT NULL" for c in TRIP_COLUMNS]
    + [
        f"NOT isnan({c})"
        for c in ["trip_distance", "pickup_longitude", "pickup_latitude", "dropoff_longitude", "dropoff_latitude"]
    ]
)
POSITIVE_SQL = "trip_distance > 0 AND passenger_count > 0 AND trip_time_in_secs > 0"
RATE_SQL = "rate_code BETWEEN 1 AND 6"
BOX_SQL = (
    "NOT isnan(pickup_latitude) AND NOT isnan(dropoff_latitude) "
    "AND NOT isnan(pickup_longitude) AND NOT isnan(dropoff_longitude) AND "
    f"pickup_latitude BETWEEN {CITY_BOX['lat_min']} AND {CITY_BOX['lat_max']} "
    f"AND dropoff_latitude BETWEEN {CITY_BOX['lat_min']} AND {CITY_BOX['lat_max']} "
    f"AND pickup_longitude BETWEEN {CITY_BOX['lon_min']} AND {CITY_BOX['lon_max']} "
    f"AND dropoff_longitude BETWEEN {CITY_BOX['lon_min']} AND {CITY_BOX['lon_max']}"
)
CLEAN_SQL = f"coalesce(({COMPLETE_SQL}) AND ({POSITIVE_SQL}) AND ({RATE_SQL}) AND ({BOX_SQL}), false)"
RUSH_SQL = f"hour({PICKUP_UTC}) BETWEEN 17 AND 19"
ZERO_SQL = "(passenger_count = 0 OR trip_distance = 0)"
