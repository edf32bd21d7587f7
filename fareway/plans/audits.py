"""Reports that point at misuse: shared licences and wrongly charged tariffs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fareway.functions.predicates import in_box
from fareway.operators.relational import bounded_broadcast
from fareway.operators.sequence import with_max_of_others
from fareway.schema import CITY_BOX


def shared_licences(trips: DataFrame, **hot) -> DataFrame:
    """Licences in use in two cabs at the same time.

    A trip conflicts if, when it began, another trip of its licence was under
    way in a different cab: begun then or before, and not yet over. Per
    licence with such a trip: trips and distinct cabs of all its complete
    records, conflicting trips, and the first one's pickup.

    Trips of a licence and cab that begin together are merged first, so the
    ordered scan sees a row for each; it never compares pairs of trips.
    """
    starts = (
        trips.select("hack_license", "medallion", "pickup_datetime", "dropoff_datetime")
        .dropna()
        .groupBy("hack_license", "medallion", "pickup_datetime")
        .agg(F.count(F.lit(1)).alias("_trips"), F.max("dropoff_datetime").alias("dropoff_datetime"))
    )
    busy = with_max_of_others(starts, "hack_license", "pickup_datetime", "medallion", "dropoff_datetime", "_until", **hot)
    conflict = F.col("_until") > F.col("pickup_datetime")
    return (
        busy.groupBy("hack_license", "medallion")
        .agg(
            F.sum("_trips").alias("trips"),
            F.sum(F.when(conflict, F.col("_trips")).otherwise(0)).alias("conflicting_trips"),
            F.min(F.when(conflict, F.col("pickup_datetime"))).alias("first_conflict"),
        )
        .groupBy("hack_license")
        .agg(
            F.sum("trips").alias("trips"),
            F.count(F.lit(1)).alias("cabs"),
            F.sum("conflicting_trips").alias("conflicting_trips"),
            F.min("first_conflict").alias("first_conflict"),
        )
        .where(F.col("conflicting_trips") > 0)
    )


# The airport that each airport tariff is for, and the tariff for trips out of town.
AIRPORT_OF_RATE = {2: "JFK", 3: "EWR"}
OUT_OF_TOWN_RATE = 4

ENDS = [("pickup_longitude", "pickup_latitude"), ("dropoff_longitude", "dropoff_latitude")]


def _has_point(longitude: str, latitude: str) -> Column:
    """Both coordinates are numbers and not the (0, 0) that meters write without a fix."""
    known = F.col(longitude).isNotNull() & F.col(latitude).isNotNull() & ~F.isnan(longitude) & ~F.isnan(latitude)
    return known & ~((F.col(longitude) == 0) & (F.col(latitude) == 0))


def _touches(zone: Column) -> Column:
    """The trip begins or ends within the zone; NaN bounds hold no point, as NaN sorts last."""
    inside = [
        F.col(lon).between(zone["min_longitude"], zone["max_longitude"]) & ~F.isnan(zone["max_longitude"])
        & F.col(lat).between(zone["min_latitude"], zone["max_latitude"]) & ~F.isnan(zone["max_latitude"])
        for lon, lat in ENDS
    ]
    return inside[0] | inside[1]


def tariff_audit(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Per driver and special tariff: judged trips, and how many had neither end where the tariff applies.

    Airport tariffs apply within the airport's zones, the out-of-town tariff
    outside the city box. Trips without both end points are not judged.
    """
    judged = trips.where(F.col("rate_code").isin(*AIRPORT_OF_RATE, OUT_OF_TOWN_RATE) & _has_point(*ENDS[0]) & _has_point(*ENDS[1]))
    rate = F.coalesce(*[F.when(F.col("airport_code") == airport, F.lit(code)) for code, airport in AIRPORT_OF_RATE.items()])
    # A row per tariff with its airport's zones, a short hand-kept list: trips are never multiplied.
    places = (
        zones.groupBy(rate.alias("rate_code"))
        .agg(F.collect_list(F.struct("min_longitude", "max_longitude", "min_latitude", "max_latitude")).alias("_zones"))
    )
    out_of_town = ~in_box(ENDS[:1]) | ~in_box(ENDS[1:])
    placed = F.when(F.col("rate_code") == OUT_OF_TOWN_RATE, out_of_town).otherwise(
        F.coalesce(F.exists("_zones", _touches), F.lit(False))
    )
    return (
        judged.join(bounded_broadcast(places), "rate_code", "left")
        .groupBy("hack_license", "rate_code")
        .agg(F.count(F.lit(1)).alias("trips"), F.count_if(~placed).alias("misplaced_trips"))
        .withColumn("misplaced_share", F.col("misplaced_trips") / F.col("trips"))
    )


# Expected-result SQL (DuckDB) for the audits.

SHARED_LICENCES_SQL = """
WITH t AS (SELECT hack_license, medallion, pickup_datetime AS p, dropoff_datetime AS d FROM trips
           WHERE hack_license IS NOT NULL AND medallion IS NOT NULL
             AND pickup_datetime IS NOT NULL AND dropoff_datetime IS NOT NULL),
c AS (SELECT *, EXISTS (SELECT 1 FROM t o WHERE o.hack_license = t.hack_license AND o.medallion <> t.medallion
                          AND o.p <= t.p AND o.d > t.p) AS conflict FROM t)
SELECT hack_license, count(*) AS trips, count(DISTINCT medallion) AS cabs,
       count(*) FILTER (conflict) AS conflicting_trips, min(p) FILTER (conflict) AS first_conflict
FROM c GROUP BY hack_license HAVING count(*) FILTER (conflict) > 0
"""

_END_POINTS = [f"{end}_{axis}" for end in ("pickup", "dropoff") for axis in ("longitude", "latitude")]


def _end_in_zone(end: str) -> str:
    return " AND ".join(
        f"NOT isnan(min_{a}) AND NOT isnan(max_{a}) AND {end}_{a} BETWEEN min_{a} AND max_{a}" for a in ("longitude", "latitude")
    )


def _end_in_town(end: str) -> str:
    b = CITY_BOX
    return f"{end}_longitude BETWEEN {b['lon_min']} AND {b['lon_max']} AND {end}_latitude BETWEEN {b['lat_min']} AND {b['lat_max']}"


TARIFF_AUDIT_SQL = f"""
WITH j AS (SELECT * FROM trips WHERE rate_code IN (2, 3, 4)
             AND {" AND ".join(f"{c} IS NOT NULL AND NOT isnan({c})" for c in _END_POINTS)}
             AND NOT (pickup_longitude = 0 AND pickup_latitude = 0) AND NOT (dropoff_longitude = 0 AND dropoff_latitude = 0)),
m AS (SELECT hack_license, rate_code, CASE
        WHEN rate_code = 4 THEN ({_end_in_town("pickup")}) AND ({_end_in_town("dropoff")})
        ELSE NOT EXISTS (SELECT 1 FROM airport_zones z
                         WHERE z.airport_code = CASE j.rate_code WHEN 2 THEN 'JFK' ELSE 'EWR' END
                           AND (({_end_in_zone("pickup")}) OR ({_end_in_zone("dropoff")}))) END AS misplaced FROM j)
SELECT hack_license, rate_code, count(*) AS trips, count(*) FILTER (misplaced) AS misplaced_trips,
       count(*) FILTER (misplaced) / count(*) AS misplaced_share
FROM m GROUP BY hack_license, rate_code
"""
