"""Trips by place: airport demand and travel times between city areas."""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fareway.functions.calendar import utc_hour
from fareway.functions.predicates import in_box
from fareway.operators.relational import bounded_broadcast
from fareway.operators.sequence import with_previous_max
from fareway.schema import CITY_BOX
from fareway.session import stored
from fareway.sqltext import CLEAN_SQL, PICKUP_UTC

log = logging.getLogger(__name__)

BOUNDS = ["min_longitude", "max_longitude", "min_latitude", "max_latitude"]


def _inside(point: str) -> Column:
    """The trip's pickup or dropoff lies within the zone; a null or NaN lies nowhere."""
    within = F.lit(True)
    for axis in ("longitude", "latitude"):
        at = F.col(f"{point}_{axis}")
        within = within & ~F.isnan(at) & at.between(F.col(f"min_{axis}"), F.col(f"max_{axis}"))
    return F.coalesce(within, F.lit(False))


def airport_trip_share(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Per zone and UTC pickup hour: trips that start there, end there, or do either, and their share.

    The zones are a short hand-kept list, so each trip is compared with all of
    them. Hours with trips appear for every zone, also where it has none.
    """
    dated = trips.where(F.col("pickup_datetime").isNotNull()).withColumn("pickup_hour", utc_hour("pickup_datetime"))
    hours = dated.groupBy("pickup_hour").agg(F.count(F.lit(1)).alias("_all"))
    valid = zones.where(" AND ".join(f"NOT isnan({c})" for c in BOUNDS))
    start, end = _inside("pickup"), _inside("dropoff")
    used = dated.select("pickup_hour", "pickup_longitude", "pickup_latitude", "dropoff_longitude", "dropoff_latitude")
    counts = (
        used.join(bounded_broadcast(valid.select("zone_id", *BOUNDS)), start | end)
        .groupBy("zone_id", "pickup_hour")
        .agg(F.count_if(start).alias("pickup_trips"), F.count_if(end).alias("dropoff_trips"), F.count(F.lit(1)).alias("airport_trips"))
    )
    number = lambda name: F.coalesce(F.col(name), F.lit(0).cast("long"))
    return (
        zones.select("zone_id", "airport_code")
        .join(bounded_broadcast(hours), F.lit(True))
        .join(counts, ["zone_id", "pickup_hour"], "left")
        .select(
            "zone_id", "airport_code", "pickup_hour",
            *[number(c).alias(c) for c in ("pickup_trips", "dropoff_trips", "airport_trips")],
            (number("airport_trips") / F.col("_all")).alias("share"),
        )
    )


def cell(coordinate: str) -> Column:
    """The hundredth of a degree that a coordinate falls in, as a whole number."""
    return F.floor(F.col(coordinate) * F.lit(100.0)).cast("int")


def area_travel_times(trips: DataFrame) -> DataFrame:
    """Per pickup and dropoff area (hundredths of a degree): trips, exact median duration, mean distance.

    The median counts equal durations together, so a busy pair of areas costs
    one entry per distinct second.
    """
    cells = {
        f"{point}_{short}_cell": cell(f"{point}_{axis}")
        for point in ("pickup", "dropoff")
        for short, axis in (("lon", "longitude"), ("lat", "latitude"))
    }
    return (
        trips.select(*[c.alias(name) for name, c in cells.items()], "trip_time_in_secs", "trip_distance")
        .groupBy(*cells)
        .agg(
            F.count(F.lit(1)).alias("trips"),
            F.median("trip_time_in_secs").alias("median_duration_secs"),
            F.avg("trip_distance").alias("avg_distance"),
        )
    )


STOPPED_AFTER_SECS = 4 * 3600


def next_fare_wait(trips: DataFrame, **hot) -> DataFrame:
    """Per dropoff area and UTC hour: dropoffs, how many led to a next fare, and the exact median wait for it.

    The next fare is the cab's earliest pickup at or after the dropoff, on any
    of its records; after 4 hours without one the cab has stopped work. A
    cab's pickups and dropoffs are scanned once, latest first, carrying the
    earliest pickup so far; equal ones are merged before, and cabs with very
    many records are split over tasks.
    """
    used = in_box([("dropoff_longitude", "dropoff_latitude")]) & (F.col("dropoff_datetime") > F.col("pickup_datetime"))
    cabs = trips.where(F.col("medallion").isNotNull() & F.col("pickup_datetime").isNotNull())
    before = lambda time: -F.unix_micros(time)  # ascending: latest first
    pickups = cabs.select("medallion", before("pickup_datetime").alias("at")).distinct().withColumn("pickup", F.col("at"))
    dropoffs = (
        cabs.where(used)
        .groupBy(
            "medallion", before("dropoff_datetime").alias("at"),
            cell("dropoff_longitude").alias("lon_cell"), cell("dropoff_latitude").alias("lat_cell"),
        )
        .agg(F.count(F.lit(1)).alias("n"))
    )
    events = pickups.unionByName(dropoffs, allowMissingColumns=True).withColumn("dropoff", F.col("n").isNotNull())
    order = ["at", "dropoff", "lon_cell", "lat_cell"]  # a pickup at the very moment of a dropoff counts
    scanned = with_previous_max(events, "medallion", order, "pickup", "_next", **hot).where("dropoff")
    wait = (F.col("at") - F.col("_next")) / 1_000_000
    rows = scanned.select(
        "lon_cell", "lat_cell", utc_hour(F.timestamp_micros(-F.col("at"))).alias("dropoff_hour"), "n",
        F.when(wait <= STOPPED_AFTER_SECS, wait).alias("wait"),
    )
    return rows.groupBy("lon_cell", "lat_cell", "dropoff_hour").agg(
        F.sum("n").alias("dropoffs"),
        F.sum(F.when(F.col("wait").isNotNull(), F.col("n")).otherwise(0)).alias("waits"),
        F.percentile("wait", 0.5, F.col("n")).alias("median_wait_secs"),
    )


HOURS = 168
WEEKS = 3


def pickup_forecast(trips: DataFrame, first_day: dt.date) -> DataFrame:
    """Forecast and actual pickups of each city area and hour of the week that begins on ``first_day``.

    The forecast is the mean of the same hour one, two and three weeks before.
    An area (hundredths of a degree) with any pickup in those four weeks has a
    row for each of the week's 168 hours, in UTC; hours without pickups count
    as 0. Logs the mean absolute error over all rows.

    An hour's place in the week is the same in all four weeks, so trips are
    aggregated once, to at most 168 rows an area.
    """
    start = int(dt.datetime(first_day.year, first_day.month, first_day.day, tzinfo=dt.timezone.utc).timestamp()) // 3600
    hour = F.floor(F.unix_seconds("pickup_datetime") / 3600) - start
    areas = {"lon_cell": cell("pickup_longitude"), "lat_cell": cell("pickup_latitude")}
    since, until = (F.timestamp_seconds(F.lit(3600 * (start + h))) for h in (-WEEKS * HOURS, HOURS))
    counts = (
        trips.where((F.col("pickup_datetime") >= since) & (F.col("pickup_datetime") < until))
        .where(in_box([("pickup_longitude", "pickup_latitude")]))
        .select(*[c.alias(name) for name, c in areas.items()], hour.alias("hour"))
        .groupBy("lon_cell", "lat_cell", F.pmod("hour", F.lit(HOURS)).cast("int").alias("slot"))
        .agg(F.count_if(F.col("hour") >= 0).alias("trips"), F.count_if(F.col("hour") < 0).alias("earlier"))
    )
    counts = stored(counts, "pickup-counts")
    slots = counts.select("lon_cell", "lat_cell").distinct().withColumn("slot", F.explode(F.sequence(F.lit(0), F.lit(HOURS - 1))))
    rows = slots.join(counts, ["lon_cell", "lat_cell", "slot"], "left").select(
        "lon_cell",
        "lat_cell",
        F.timestamp_seconds(F.lit(3600) * (F.lit(start) + F.col("slot"))).alias("hour_start"),
        F.coalesce("trips", F.lit(0).cast("long")).alias("trips"),
        (F.coalesce("earlier", F.lit(0)) / F.lit(WEEKS)).alias("forecast"),
    )
    # Hours without a count have no error, so the few stored counts are enough.
    errors = counts.agg(F.sum(F.abs(F.col("trips") - F.col("earlier") / WEEKS)), F.countDistinct("lon_cell", "lat_cell")).first()
    if errors[1]:
        log.info("mean absolute error of the forecast: %.3f pickups an hour", errors[0] / (errors[1] * HOURS))
    return rows


# One cell in so many trips makes an area busy.
BUSY_SHARE = 2_000


def busy_pickup_areas(trips: DataFrame, cells_per_degree: float = 500.0, share: int = BUSY_SHARE) -> DataFrame:
    """Busy grid cells, joined with all busy cells that a chain of neighbours links to them.

    A cell is busy if it holds at least one in ``share`` of the pickups in the
    city box, so there are at most ``share`` busy cells, whatever the number
    of trips; only they reach the driver, where the chains are followed.
    Corners count as neighbours. An area is named by its cell with the most
    trips, ties going to the smallest longitude, then latitude.
    """
    counts = (
        trips.where(in_box([("pickup_longitude", "pickup_latitude")]))
        .select(*[F.floor(F.col(f"pickup_{axis}") * F.lit(cells_per_degree)).cast("int").alias(name)
                  for name, axis in (("lon_cell", "longitude"), ("lat_cell", "latitude"))])
        .groupBy("lon_cell", "lat_cell").agg(F.count(F.lit(1)).alias("trips"))
    )
    counts = stored(counts, "pickup-cells")
    total = counts.agg(F.sum("trips")).first()[0] or 0
    busy = {(r.lon_cell, r.lat_cell): r.trips for r in counts.where(F.col("trips") * share >= total).collect()}
    rows, left = [], set(busy)
    while left:
        area, edge = [], [left.pop()]
        while edge:
            lon, lat = edge.pop()
            area.append((lon, lat))
            near = left & {(lon + i, lat + j) for i in (-1, 0, 1) for j in (-1, 0, 1)}
            left -= near
            edge += near
        centre = min(area, key=lambda c: (-busy[c], c))
        trips_inside = sum(busy[c] for c in area)
        rows += [(*c, busy[c], *centre, len(area), trips_inside) for c in area]
    schema = ("lon_cell int, lat_cell int, trips long, area_lon_cell int, area_lat_cell int, area_cells long, area_trips long")
    return trips.sparkSession.createDataFrame(rows, schema)


# Expected-result SQL (DuckDB).


def _inside_sql(point: str) -> str:
    return " AND ".join(
        f"NOT isnan({point}_{axis}) AND NOT isnan(min_{axis}) AND NOT isnan(max_{axis}) "
        f"AND {point}_{axis} BETWEEN min_{axis} AND max_{axis}"
        for axis in ("longitude", "latitude")
    )


AIRPORT_TRIP_SHARE_SQL = f"""
SELECT zone_id, airport_code, hour({PICKUP_UTC})::INT AS pickup_hour,
       count_if({_inside_sql('pickup')}) AS pickup_trips, count_if({_inside_sql('dropoff')}) AS dropoff_trips,
       count_if(({_inside_sql('pickup')}) OR ({_inside_sql('dropoff')})) AS airport_trips,
       count_if(({_inside_sql('pickup')}) OR ({_inside_sql('dropoff')})) / count(*) AS share
FROM trips, airport_zones WHERE pickup_datetime IS NOT NULL
GROUP BY ALL
"""

AREA_TRAVEL_TIMES_SQL = f"""
SELECT floor(pickup_longitude * 100.0::DOUBLE)::INT AS pickup_lon_cell, floor(pickup_latitude * 100.0::DOUBLE)::INT AS pickup_lat_cell,
       floor(dropoff_longitude * 100.0::DOUBLE)::INT AS dropoff_lon_cell, floor(dropoff_latitude * 100.0::DOUBLE)::INT AS dropoff_lat_cell,
       count(*) AS trips, median(trip_time_in_secs)::DOUBLE AS median_duration_secs, avg(trip_distance) AS avg_distance
FROM trips WHERE {CLEAN_SQL}
GROUP BY 1, 2, 3, 4
"""

_PICKUP_IN_BOX = (
    f"NOT isnan(pickup_longitude) AND NOT isnan(pickup_latitude) "
    f"AND pickup_longitude BETWEEN {CITY_BOX['lon_min']} AND {CITY_BOX['lon_max']} "
    f"AND pickup_latitude BETWEEN {CITY_BOX['lat_min']} AND {CITY_BOX['lat_max']}"
)

# For the week from 2024-10-25.
PICKUP_FORECAST_SQL = f"""
WITH t AS (SELECT floor(pickup_longitude * 100.0::DOUBLE)::INT AS lon_cell, floor(pickup_latitude * 100.0::DOUBLE)::INT AS lat_cell,
                  date_trunc('hour', {PICKUP_UTC}) AS h
           FROM trips WHERE {_PICKUP_IN_BOX} AND {PICKUP_UTC} >= TIMESTAMP '2024-10-04' AND {PICKUP_UTC} < TIMESTAMP '2024-11-01'),
c AS (SELECT lon_cell, lat_cell, h, count(*) AS n FROM t GROUP BY ALL),
g AS (SELECT lon_cell, lat_cell, unnest(generate_series(TIMESTAMP '2024-10-25', TIMESTAMP '2024-10-31 23:00:00', INTERVAL 1 HOUR)) AS h
      FROM (SELECT DISTINCT lon_cell, lat_cell FROM c))
SELECT g.lon_cell, g.lat_cell, timezone('UTC', g.h) AS hour_start,
       CAST(coalesce(sum(c.n) FILTER (c.h = g.h), 0) AS BIGINT) AS trips,
       coalesce(sum(c.n) FILTER (c.h < g.h), 0) / 3.0::DOUBLE AS forecast
FROM g LEFT JOIN c ON c.lon_cell = g.lon_cell AND c.lat_cell = g.lat_cell
                  AND c.h IN (g.h, g.h - INTERVAL 7 DAY, g.h - INTERVAL 14 DAY, g.h - INTERVAL 21 DAY)
GROUP BY ALL
"""

BUSY_PICKUP_AREAS_SQL = f"""
WITH RECURSIVE c AS (SELECT floor(pickup_longitude * 500.0::DOUBLE)::INT AS lon, floor(pickup_latitude * 500.0::DOUBLE)::INT AS lat,
                            count(*) AS n FROM trips WHERE {_PICKUP_IN_BOX} GROUP BY ALL),
b AS (SELECT * FROM c WHERE n * 2000 >= (SELECT sum(n) FROM c)),
r AS (SELECT lon, lat, lon AS to_lon, lat AS to_lat FROM b
      UNION SELECT r.lon, r.lat, b.lon, b.lat FROM r JOIN b ON abs(b.lon - r.to_lon) <= 1 AND abs(b.lat - r.to_lat) <= 1),
a AS (SELECT r.lon, r.lat, count(*) AS area_cells, CAST(sum(n) AS BIGINT) AS area_trips,
             first(r.to_lon ORDER BY n DESC, r.to_lon, r.to_lat) AS area_lon_cell,
             first(r.to_lat ORDER BY n DESC, r.to_lon, r.to_lat) AS area_lat_cell
      FROM r JOIN b ON b.lon = r.to_lon AND b.lat = r.to_lat GROUP BY ALL)
SELECT b.lon AS lon_cell, b.lat AS lat_cell, b.n AS trips, area_lon_cell, area_lat_cell, area_cells, area_trips
FROM a JOIN b ON a.lon = b.lon AND a.lat = b.lat
"""

NEXT_FARE_WAIT_SQL = f"""
WITH p AS (SELECT DISTINCT medallion, pickup_datetime AS p FROM trips WHERE medallion IS NOT NULL AND pickup_datetime IS NOT NULL),
d AS (SELECT medallion, dropoff_datetime AS d, floor(dropoff_longitude * 100.0::DOUBLE)::INT AS lon_cell,
             floor(dropoff_latitude * 100.0::DOUBLE)::INT AS lat_cell FROM trips
      WHERE medallion IS NOT NULL AND dropoff_datetime > pickup_datetime
        AND {_PICKUP_IN_BOX.replace("pickup", "dropoff")}),
w AS (SELECT d.*, epoch_us(p.p) - epoch_us(d.d) AS us FROM d ASOF LEFT JOIN p ON p.medallion = d.medallion AND p.p >= d.d)
SELECT lon_cell, lat_cell, hour(timezone('UTC', d))::INT AS dropoff_hour, count(*) AS dropoffs,
       count(*) FILTER (us <= 14400000000) AS waits, median(us / 1000000.0) FILTER (us <= 14400000000) AS median_wait_secs
FROM w GROUP BY ALL
"""
