"""The report's questions, as presets over the generic operators.

All questions run on the table as given (uncleaned unless stated), so dirty
placeholders such as a (0, 0) pickup take part, and repeated rows count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fareway.functions.calendar import utc_day_of_month
from fareway.functions.numeric import mean_of_pair
from fareway.functions.predicates import any_zero, in_hours
from fareway.operators.relational import (
    bounded_broadcast,
    cap,
    count_by,
    enrich,
    exclude,
    mean_by,
    sum_by,
    top_k,
    top_n_per_group,
)
from fareway.operators.cleaning import clean
from fareway.operators.sequence import with_previous_value
from fareway.schema import RUSH_HOURS, TRIP_COLUMNS
from fareway.sqltext import CLEAN_SQL, PICKUP_UTC, RUSH_SQL, TRIP_COLUMN_LIST, ZERO_SQL, spark_round

PICKUP_POINT = ["pickup_longitude", "pickup_latitude"]


def rush_hour_trips(trips: DataFrame, lo: int = RUSH_HOURS[0], hi: int = RUSH_HOURS[1]) -> DataFrame:
    """Trips whose UTC pickup hour lies in ``[lo, hi]`` (17:00:00 to 19:59:59)."""
    return trips.where(in_hours("pickup_datetime", lo, hi))


def pickup_point_counts(trips: DataFrame) -> DataFrame:
    """Trip count per exact (longitude, latitude) pickup pair."""
    return count_by(trips, PICKUP_POINT)


def rush_hour_hotspots(trips: DataFrame, k: int = 100, lo: int = RUSH_HOURS[0], hi: int = RUSH_HOURS[1]) -> DataFrame:
    """The ``k`` busiest exact pickup points in pickup hours ``lo``..``hi``.

    Ties in count go by longitude, then latitude, ascending with nulls first,
    so the cut at ``k`` is repeatable.
    """
    counts = pickup_point_counts(rush_hour_trips(trips, lo, hi))
    return top_k(
        counts,
        [F.col("count").desc(), F.col("pickup_longitude").asc_nulls_first(), F.col("pickup_latitude").asc_nulls_first()],
        k,
    )


def vendor_averages(trips: DataFrame) -> DataFrame:
    """Mean duration and distance per vendor code as written, rounded to 2 places."""
    return mean_by(
        trips,
        "vendor_id",
        {"avg_duration_secs": "trip_time_in_secs", "avg_distance_miles": "trip_distance"},
    )


def zero_trips(trips: DataFrame) -> DataFrame:
    """Trips with no passengers or no distance."""
    return trips.where(any_zero(("passenger_count", "trip_distance")))


def zero_trip_count(trips: DataFrame) -> DataFrame:
    """One row: the number of zero trips."""
    return trips.agg(F.count_if(F.coalesce(any_zero(("passenger_count", "trip_distance")), F.lit(False))).alias("zero_trips"))


def zero_trips_sample(trips: DataFrame, n: int = 1000) -> DataFrame:
    """Up to ``n`` zero trips, any of them."""
    return cap(zero_trips(trips), n)


def trips_with_rate_name(trips: DataFrame, rates: DataFrame) -> DataFrame:
    """Trips with their tariff name; unknown or null codes drop out."""
    named = enrich(trips, rates.select("rate_code", "rate_name"), "rate_code")
    return named.select(*TRIP_COLUMNS, "rate_name")


def distance_by_rate(trips: DataFrame, rates: DataFrame) -> DataFrame:
    """Total miles per named tariff, largest first."""
    named = enrich(trips.select("rate_code", "trip_distance"), rates.select("rate_code", "rate_name"), "rate_code")
    return sum_by(named, "rate_name", "trip_distance", "total_distance").orderBy(F.col("total_distance").desc())


def longest_trips_per_day(trips: DataFrame, n: int = 3, partition: Column | None = None) -> DataFrame:
    """Trips ranked at most ``n`` by distance within their group.

    The group is ``partition``, by default the UTC day of month of the
    pickup, so the 5th of two months share a group and null pickups form one
    group (pass ``utc_date("pickup_datetime")`` for calendar days). Null
    distances rank last.
    """
    group = partition if partition is not None else utc_day_of_month("pickup_datetime")
    ranked = top_n_per_group(
        trips.select("pickup_datetime", "trip_distance", group.alias("_group")),
        [F.col("_group")],
        [F.col("trip_distance").desc_nulls_last()],
        n,
    )
    return ranked.select("pickup_datetime", "trip_distance", "rank").orderBy(
        F.col("pickup_datetime").asc_nulls_first(), F.col("rank").asc()
    )


def trips_without_excluded_drivers(trips: DataFrame, excluded: DataFrame) -> DataFrame:
    """Trips of drivers not on the list; trips with no driver are kept."""
    return exclude(trips, excluded, "hack_license")


def driver_moving_distance(trips: DataFrame, excluded: DataFrame, extra: list[str] | None = None, **hot) -> DataFrame:
    """Two-trip moving mean distance per driver, over non-excluded drivers.

    A driver's trips are ordered by pickup time (nulls first), ties broken by
    the other columns in schema order; ``sliding_avg_distance`` is the mean of
    the non-null distances of a trip and the one before it, rounded half up
    on the mean's decimal text. ``extra`` columns ride along unchanged.
    """
    kept = exclude(trips, excluded, "hack_license")
    order = ["pickup_datetime"] + [c for c in TRIP_COLUMNS if c not in ("hack_license", "pickup_datetime")] + list(extra or [])
    with_prev = with_previous_value(kept, "hack_license", order, "trip_distance", "_prev_distance", **hot)
    out_cols = ["hack_license"] + [c for c in TRIP_COLUMNS if c != "hack_license"]
    return with_prev.select(
        *(list(extra or []) + out_cols),
        mean_of_pair(F.col("trip_distance"), F.col("_prev_distance")).alias("sliding_avg_distance"),
    )


# Enough trips of a driver for a sample to show how the mean moves.
TYPICAL_TRIPS = 20


def driver_moving_distance_sample(trips: DataFrame, excluded: DataFrame, n: int = 1000, **hot) -> DataFrame:
    """Up to ``n`` rows of the moving-distance result, any of them.

    As many drivers have at least as many trips, so only the trips of ``n``
    drivers are put in order: those with a typical number of trips, not the
    shared default licence.
    """
    sizes = exclude(trips.select("hack_license"), excluded, "hack_license").groupBy("hack_license").count()
    picked = sizes.orderBy(F.abs(F.col("count") - TYPICAL_TRIPS), "hack_license").limit(n).select(F.col("hack_license").alias("_driver"))
    some = trips.join(F.broadcast(picked), F.col("hack_license").eqNullSafe(F.col("_driver")), "left_semi")
    return cap(driver_moving_distance(some, excluded, **hot), n)


def cleaned_rush_hour_hotspots(trips: DataFrame, k: int = 100) -> DataFrame:
    """Rush-hour hotspots over cleaned trips only."""
    return rush_hour_hotspots(clean(trips), k)


def longest_trips_top_k(trips: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` longest trips; ties go by the other columns, ascending."""
    order = [F.col("trip_distance").desc_nulls_last()] + [
        F.col(c).asc_nulls_first() for c in TRIP_COLUMNS if c != "trip_distance"
    ]
    return top_k(trips, order, k)


def trips_sorted_by_pickup(trips: DataFrame) -> DataFrame:
    """All trips in one global order by pickup time, null pickups first.

    Rows with equal pickup times are ordered by a per-row id, unique and
    stable for a given input layout, so the range partitioner can spread a
    pickup time shared by very many rows (or the null pickups) over several
    partitions instead of one.
    """
    return (
        trips.withColumn("_row", F.monotonically_increasing_id())
        .orderBy(F.col("pickup_datetime").asc_nulls_first(), F.col("_row"))
        .drop("_row")
    )


def rate_code_counts(trips: DataFrame, rates: DataFrame) -> DataFrame:
    """Trips per raw rate code, named where known, with its share of all trips.

    The share's denominator is the table's row count, taken as one scalar,
    so no step gathers the per-code rows into one task.
    """
    total = trips.count()
    counts = count_by(trips.select("rate_code"), ["rate_code"], "trips")
    named = counts.join(bounded_broadcast(rates.select("rate_code", "rate_name")), "rate_code", "left")
    share = F.col("trips") / F.lit(float(total)) if total else F.lit(None).cast("double")
    return named.select("rate_code", "rate_name", "trips", share.alias("share"))


# Expected-result SQL (DuckDB) for the questions whose rows are fully determined.

RUSH_HOUR_TRIPS_SQL = f"SELECT {TRIP_COLUMN_LIST} FROM trips WHERE {RUSH_SQL}"

PICKUP_POINT_COUNTS_SQL = """
SELECT pickup_longitude, pickup_latitude, count(*) AS count
FROM trips GROUP BY pickup_longitude, pickup_latitude
"""

RUSH_HOUR_HOTSPOTS_SQL = f"""
SELECT pickup_longitude, pickup_latitude, count(*) AS count
FROM trips WHERE {RUSH_SQL}
GROUP BY pickup_longitude, pickup_latitude
ORDER BY count DESC, pickup_longitude ASC NULLS FIRST, pickup_latitude ASC NULLS FIRST
LIMIT 100
"""

CLEANED_RUSH_HOUR_HOTSPOTS_SQL = f"""
SELECT pickup_longitude, pickup_latitude, count(*) AS count
FROM trips WHERE {RUSH_SQL} AND {CLEAN_SQL}
GROUP BY pickup_longitude, pickup_latitude
ORDER BY count DESC, pickup_longitude ASC NULLS FIRST, pickup_latitude ASC NULLS FIRST
LIMIT 100
"""

VENDOR_AVERAGES_SQL = f"""
SELECT vendor_id,
       {spark_round('avg(trip_time_in_secs)')} AS avg_duration_secs,
       {spark_round('avg(trip_distance)')} AS avg_distance_miles
FROM trips GROUP BY vendor_id
"""

ZERO_TRIPS_SQL = f"SELECT {TRIP_COLUMN_LIST} FROM trips WHERE {ZERO_SQL}"

ZERO_TRIP_COUNT_SQL = f"SELECT count(*) AS zero_trips FROM trips WHERE {ZERO_SQL}"

TRIPS_WITH_RATE_NAME_SQL = f"""
SELECT {', '.join('t.' + c for c in TRIP_COLUMNS)}, r.rate_name
FROM trips t JOIN rate_codes r ON t.rate_code = r.rate_code
"""

DISTANCE_BY_RATE_SQL = f"""
SELECT r.rate_name, {spark_round('sum(t.trip_distance)')} AS total_distance
FROM trips t JOIN rate_codes r ON t.rate_code = r.rate_code
GROUP BY r.rate_name ORDER BY total_distance DESC
"""

LONGEST_TRIPS_PER_DAY_SQL = f"""
SELECT pickup_datetime, trip_distance, rank FROM (
  SELECT pickup_datetime, trip_distance,
         rank() OVER (PARTITION BY day({PICKUP_UTC}) ORDER BY trip_distance DESC NULLS LAST) AS rank
  FROM trips)
WHERE rank <= 3
ORDER BY pickup_datetime ASC NULLS FIRST, rank
"""

TRIPS_WITHOUT_EXCLUDED_DRIVERS_SQL = f"""
SELECT hack_license, {', '.join(c for c in TRIP_COLUMNS if c != 'hack_license')}
FROM trips t
WHERE t.hack_license IS NULL
   OR NOT EXISTS (SELECT 1 FROM excluded_drivers e WHERE e.hack_license = t.hack_license)
"""

_ORDER_AFTER_PICKUP = ", ".join(
    f"{c} ASC NULLS FIRST" for c in TRIP_COLUMNS if c not in ("hack_license", "pickup_datetime")
)

_PAIR_MEAN = spark_round("coalesce((trip_distance + prev) / 2, trip_distance, prev)")

DRIVER_MOVING_DISTANCE_SQL = f"""
WITH kept AS ({TRIPS_WITHOUT_EXCLUDED_DRIVERS_SQL}),
w AS (
  SELECT *, lag(trip_distance) OVER (
    PARTITION BY hack_license
    ORDER BY pickup_datetime ASC NULLS FIRST, {_ORDER_AFTER_PICKUP}) AS prev
  FROM kept)
SELECT hack_license, {', '.join(c for c in TRIP_COLUMNS if c != 'hack_license')},
  {_PAIR_MEAN} AS sliding_avg_distance
FROM w
"""

LONGEST_TRIPS_TOP_K_SQL = f"""
SELECT {TRIP_COLUMN_LIST} FROM trips
ORDER BY trip_distance DESC NULLS LAST,
  {', '.join(f'{c} ASC NULLS FIRST' for c in TRIP_COLUMNS if c != 'trip_distance')}
LIMIT 100
"""

TRIPS_SORTED_BY_PICKUP_SQL = f"SELECT {TRIP_COLUMN_LIST} FROM trips ORDER BY pickup_datetime ASC NULLS FIRST"

RATE_CODE_COUNTS_SQL = """
SELECT c.rate_code, r.rate_name, c.trips, c.trips / sum(c.trips) OVER () AS share
FROM (SELECT rate_code, count(*) AS trips FROM trips GROUP BY rate_code) c
LEFT JOIN rate_codes r ON c.rate_code = r.rate_code
"""
