"""Daily, hourly and per-driver summaries of trips.

Grouped aggregates run a partial aggregation in every task before the
shuffle, so the shared default licence, or a busy day, sends one partial row
per task rather than its trips.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fareway.functions.calendar import utc_date, utc_day_of_week, utc_hour
from fareway.operators.relational import bounded_broadcast
from fareway.operators.sequence import with_previous_max, with_running_sum
from fareway.schema import TRIP_COLUMNS
from fareway.sqltext import CLEAN_SQL, PICKUP_UTC


def hourly_demand(trips: DataFrame) -> DataFrame:
    """Trips, mean distance and mean duration per UTC weekday and pickup hour."""
    return (
        trips.select(
            utc_day_of_week("pickup_datetime").alias("day_of_week"),
            utc_hour("pickup_datetime").alias("pickup_hour"),
            "trip_distance",
            "trip_time_in_secs",
        )
        .groupBy("day_of_week", "pickup_hour")
        .agg(
            F.count(F.lit(1)).alias("trips"),
            F.avg("trip_distance").alias("avg_distance"),
            F.avg("trip_time_in_secs").alias("avg_duration_secs"),
        )
    )


def daily_trip_summary(trips: DataFrame) -> DataFrame:
    """Per UTC pickup date: trips, distinct drivers, total miles, mean duration."""
    return (
        trips.where(F.col("pickup_datetime").isNotNull())
        .select(utc_date("pickup_datetime").alias("pickup_date"), "hack_license", "trip_distance", "trip_time_in_secs")
        .groupBy("pickup_date")
        .agg(
            F.count(F.lit(1)).alias("trips"),
            F.countDistinct("hack_license").alias("drivers"),
            F.sum("trip_distance").alias("total_distance"),
            F.avg("trip_time_in_secs").alias("avg_duration_secs"),
        )
    )


def driver_daily_totals(trips: DataFrame) -> DataFrame:
    """Per driver and UTC pickup date: trips, miles, seconds, first pickup, last dropoff."""
    return (
        trips.select(
            "hack_license",
            utc_date("pickup_datetime").alias("pickup_date"),
            "trip_distance",
            "trip_time_in_secs",
            "pickup_datetime",
            "dropoff_datetime",
        )
        .groupBy("hack_license", "pickup_date")
        .agg(
            F.count(F.lit(1)).alias("trips"),
            F.sum("trip_distance").alias("total_distance"),
            F.sum(F.col("trip_time_in_secs").cast("long")).alias("total_secs"),
            F.min("pickup_datetime").alias("first_pickup"),
            F.max("dropoff_datetime").alias("last_dropoff"),
        )
    )


def excluded_driver_activity(trips: DataFrame, excluded: DataFrame) -> DataFrame:
    """Trips, miles and last pickup per distinct listed licence; zero trips when none.

    Trips are first cut to listed licences with a broadcast semi-join, so only
    their rows are aggregated and shuffled.
    """
    listed = excluded.select("hack_license").where(F.col("hack_license").isNotNull()).distinct()
    listed_b = bounded_broadcast(listed)
    activity = (
        trips.select("hack_license", "trip_distance", "pickup_datetime")
        .join(listed_b, "hack_license", "left_semi")
        .groupBy("hack_license")
        .agg(
            F.count(F.lit(1)).alias("trips"),
            F.sum("trip_distance").alias("total_distance"),
            F.max("pickup_datetime").alias("last_pickup"),
        )
    )
    return listed.join(activity, "hack_license", "left").select(
        "hack_license",
        F.coalesce(F.col("trips"), F.lit(0).cast("long")).alias("trips"),
        "total_distance",
        "last_pickup",
    )



def _driver_order() -> list[str]:
    return ["pickup_datetime"] + [c for c in TRIP_COLUMNS if c not in ("hack_license", "pickup_datetime")]


def driver_shifts(trips: DataFrame, gap_minutes: int = 240, **hot) -> DataFrame:
    """Each driver's trips split into shifts at idle gaps longer than ``gap_minutes``.

    A driver's trips are ordered by pickup time, ties broken by the other
    columns; a trip starts a new shift when it is the driver's first or when
    its pickup comes more than ``gap_minutes`` after the latest dropoff so
    far, so a long trip that spans shorter ones keeps the driver busy. Per
    driver and shift (numbered from 1): first pickup, last dropoff, trips,
    miles and seconds. Both per-driver scans use the hot-key-safe operators,
    so the shared default licence is split across tasks.
    """
    order = _driver_order()
    busy = with_previous_max(trips.select(*TRIP_COLUMNS), "hack_license", order, "dropoff_datetime", "_busy_until", **hot)
    gap = F.unix_micros("pickup_datetime") - F.unix_micros("_busy_until")
    starts = F.when(F.col("_busy_until").isNull() | (gap > gap_minutes * 60_000_000), 1).otherwise(0)
    # Among equal trips, the one that starts the shift comes first.
    marked = busy.withColumn("_starts", starts).withColumn("_later", 1 - F.col("_starts"))
    numbered = with_running_sum(marked, "hack_license", [*order, "_later"], "_starts", "shift_no", **hot)
    return numbered.groupBy("hack_license", "shift_no").agg(
        F.min("pickup_datetime").alias("shift_start"),
        F.max("dropoff_datetime").alias("shift_end"),
        F.count(F.lit(1)).alias("trips"),
        F.sum("trip_distance").alias("total_distance"),
        F.sum(F.col("trip_time_in_secs").cast("long")).alias("total_secs"),
    )


def rate_code_drift(trips: DataFrame) -> DataFrame:
    """Per UTC pickup date and raw rate code: trips and the share of that date's trips.

    The per-date total is a window over the (date, code) counts, a few rows
    per date, never over trips.
    """
    counts = (
        trips.where(F.col("pickup_datetime").isNotNull())
        .select(utc_date("pickup_datetime").alias("pickup_date"), "rate_code")
        .groupBy("pickup_date", "rate_code")
        .agg(F.count(F.lit(1)).alias("trips"))
    )
    day_total = F.sum("trips").over(Window.partitionBy("pickup_date"))
    return counts.select("pickup_date", "rate_code", "trips", (F.col("trips") / day_total).alias("share"))


def _busy_seconds() -> Column:
    """The part of a trip after ``_busy_until``, the latest dropoff before it, in seconds."""
    start = F.greatest(F.col("pickup_datetime"), F.coalesce(F.col("_busy_until"), F.col("pickup_datetime")))
    return F.greatest(F.lit(0), F.unix_micros("dropoff_datetime") - F.unix_micros(start)) / 1_000_000


def driver_idle_time(trips: DataFrame, gap_minutes: int = 240, **hot) -> DataFrame:
    """Per driver and UTC pickup date: trips, busy seconds and idle seconds within shifts.

    Busy time is the union of the driver's trip intervals. Idle time runs
    from the latest dropoff so far to the next pickup, when that gap is at
    most ``gap_minutes`` (a longer one ends the shift). Both are charged to
    the pickup date of the later trip. ``utilisation`` is busy / (busy + idle).
    """
    rows = with_previous_max(
        trips.select(*TRIP_COLUMNS), "hack_license", _driver_order(), "dropoff_datetime", "_busy_until", **hot
    )
    gap = (F.unix_micros("pickup_datetime") - F.unix_micros("_busy_until")) / 1_000_000
    idle = F.when((gap >= 0) & (gap <= gap_minutes * 60), gap).otherwise(F.lit(0.0))
    per_day = (
        rows.select(
            "hack_license", utc_date("pickup_datetime").alias("pickup_date"), _busy_seconds().alias("_busy"), idle.alias("_idle")
        )
        .groupBy("hack_license", "pickup_date")
        .agg(
            F.count(F.lit(1)).alias("trips"),
            F.sum("_busy").cast("long").alias("busy_secs"),
            F.sum("_idle").alias("idle_secs"),
        )
    )
    return per_day.withColumn(
        "utilisation", F.try_divide(F.col("busy_secs"), F.col("busy_secs") + F.col("idle_secs"))
    )


def cab_daily_service(trips: DataFrame, **hot) -> DataFrame:
    """Per cab and UTC pickup date: trips, distinct drivers and seconds with a trip in progress.

    A cab's trips are ordered by pickup time, ties broken by the other
    columns. Busy time is the union of its trip intervals: each trip adds
    the part of [pickup, dropoff] after the latest dropoff of the cab's
    earlier trips, so overlapping records are not counted twice. Time is
    charged to the pickup date.
    """
    order = ["pickup_datetime"] + [c for c in TRIP_COLUMNS if c not in ("medallion", "pickup_datetime")]
    with_prev = with_previous_max(trips.select(*TRIP_COLUMNS), "medallion", order, "dropoff_datetime", "_busy_until", **hot)
    return (
        with_prev.select(
            "medallion", utc_date("pickup_datetime").alias("pickup_date"), "hack_license", _busy_seconds().alias("_busy")
        )
        .groupBy("medallion", "pickup_date")
        .agg(
            F.count(F.lit(1)).alias("trips"),
            F.countDistinct("hack_license").alias("drivers"),
            F.sum("_busy").alias("busy_secs"),
        )
    )


# Expected-result SQL (DuckDB) for the summaries.

HOURLY_DEMAND_SQL = f"""
SELECT dayofweek({PICKUP_UTC}) + 1 AS day_of_week, hour({PICKUP_UTC}) AS pickup_hour,
       count(*) AS trips, avg(trip_distance) AS avg_distance, avg(trip_time_in_secs) AS avg_duration_secs
FROM trips WHERE {CLEAN_SQL}
GROUP BY ALL
"""

DAILY_TRIP_SUMMARY_SQL = f"""
SELECT CAST({PICKUP_UTC} AS DATE) AS pickup_date, count(*) AS trips,
       count(DISTINCT hack_license) AS drivers, sum(trip_distance) AS total_distance,
       avg(trip_time_in_secs) AS avg_duration_secs
FROM trips WHERE pickup_datetime IS NOT NULL
GROUP BY ALL
"""

DRIVER_DAILY_TOTALS_SQL = f"""
SELECT hack_license, CAST({PICKUP_UTC} AS DATE) AS pickup_date, count(*) AS trips,
       sum(trip_distance) AS total_distance, CAST(sum(trip_time_in_secs) AS BIGINT) AS total_secs,
       min(pickup_datetime) AS first_pickup, max(dropoff_datetime) AS last_dropoff
FROM trips WHERE {CLEAN_SQL}
GROUP BY ALL
"""

EXCLUDED_DRIVER_ACTIVITY_SQL = """
SELECT l.hack_license, count(t.hack_license) AS trips,
       sum(t.trip_distance) AS total_distance, max(t.pickup_datetime) AS last_pickup
FROM (SELECT DISTINCT hack_license FROM excluded_drivers) l
LEFT JOIN trips t ON t.hack_license = l.hack_license
GROUP BY l.hack_license
"""

_SHIFT_ORDER = ", ".join(
    ["pickup_datetime ASC NULLS FIRST"]
    + [f"{c} ASC NULLS FIRST" for c in TRIP_COLUMNS if c not in ("hack_license", "pickup_datetime")]
)

_BUSY_SQL = f"""
SELECT *, max(dropoff_datetime) OVER (PARTITION BY hack_license ORDER BY {_SHIFT_ORDER}
           ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS busy_until
FROM trips WHERE {CLEAN_SQL}
"""

DRIVER_SHIFTS_SQL = f"""
WITH w AS ({_BUSY_SQL}),
b AS (SELECT *, CASE WHEN busy_until IS NULL OR epoch_us(pickup_datetime) - epoch_us(busy_until) > CAST(240 AS BIGINT) * 60000000
                THEN 1 ELSE 0 END AS starts FROM w),
s AS (SELECT *, sum(starts) OVER (PARTITION BY hack_license ORDER BY {_SHIFT_ORDER}, starts DESC
                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS shift_no FROM b)
SELECT hack_license, shift_no, min(pickup_datetime) AS shift_start, max(dropoff_datetime) AS shift_end,
       count(*) AS trips, sum(trip_distance) AS total_distance, CAST(sum(trip_time_in_secs) AS BIGINT) AS total_secs
FROM s GROUP BY hack_license, shift_no
"""

RATE_CODE_DRIFT_SQL = f"""
SELECT pickup_date, rate_code, trips, trips / sum(trips) OVER (PARTITION BY pickup_date) AS share
FROM (SELECT CAST({PICKUP_UTC} AS DATE) AS pickup_date, rate_code, count(*) AS trips
      FROM trips WHERE pickup_datetime IS NOT NULL GROUP BY ALL)
"""

DRIVER_IDLE_TIME_SQL = f"""
WITH w AS ({_BUSY_SQL}),
g AS (SELECT *, (epoch_us(pickup_datetime) - epoch_us(busy_until)) / 1000000.0 AS gap,
             greatest(0, epoch_us(dropoff_datetime) - epoch_us(greatest(pickup_datetime, coalesce(busy_until, pickup_datetime))))
               / 1000000.0 AS busy FROM w),
d AS (SELECT hack_license, CAST({PICKUP_UTC} AS DATE) AS pickup_date, count(*) AS trips,
             CAST(sum(busy) AS BIGINT) AS busy_secs,
             sum(CASE WHEN gap >= 0 AND gap <= 240 * 60 THEN gap ELSE 0.0 END) AS idle_secs
      FROM g GROUP BY ALL)
SELECT *, CASE WHEN busy_secs + idle_secs > 0 THEN busy_secs / (busy_secs + idle_secs) END AS utilisation FROM d
"""

_CAB_ORDER = ", ".join(
    ["pickup_datetime ASC NULLS FIRST"]
    + [f"{c} ASC NULLS FIRST" for c in TRIP_COLUMNS if c not in ("medallion", "pickup_datetime")]
)

CAB_DAILY_SERVICE_SQL = f"""
WITH c AS (SELECT * FROM trips WHERE {CLEAN_SQL}),
w AS (SELECT *, max(dropoff_datetime) OVER (PARTITION BY medallion ORDER BY {_CAB_ORDER}
                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS busy_until FROM c)
SELECT medallion, CAST({PICKUP_UTC} AS DATE) AS pickup_date, count(*) AS trips,
       count(DISTINCT hack_license) AS drivers,
       sum(greatest(0, epoch_us(dropoff_datetime) - epoch_us(greatest(pickup_datetime, coalesce(busy_until, pickup_datetime)))) / 1000000.0) AS busy_secs
FROM w GROUP BY ALL
"""
