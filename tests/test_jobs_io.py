"""Report job, CSV sink/source round trips and sketches."""

import math
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from fareway import analyses
from fareway.plans import jobs
from fareway.schema import TRIP_COLUMNS, TRIP_SCHEMA
from fareway.sources import csv, tables

from helpers import assert_same_rows


def _scratch():
    return tempfile.mkdtemp(prefix="fareway-io-")


def test_report_job_manifest_and_rerun(spark, sf01):
    t, r, e = tables.trips(spark, sf01), tables.rate_codes(spark, sf01), tables.excluded_drivers(spark, sf01)
    out = _scratch()
    first = {x.output: x.rows for x in jobs.report_job(spark, t, r, e, out).collect()}
    second = {x.output: x.rows for x in jobs.report_job(spark, t, r, e, out).collect()}
    assert first == second
    assert first["q1_top_rush_hour_pickups"] == 100
    assert first["q3_zero_trips_sample"] == min(1000, analyses.zero_trips(spark, sf01).count())
    assert first["q4_distance_by_rate_type"] == analyses.distance_by_rate(spark, sf01).count()
    assert first["q5_top_3_trips_per_day"] == analyses.longest_trips_per_day(spark, sf01).count()
    assert first["q6_sliding_avg_distance"] == 1000
    header = open(next(os.path.join(out, "q2_avg_stats_by_vendor", f) for f in os.listdir(os.path.join(out, "q2_avg_stats_by_vendor")) if f.endswith(".csv"))).readline()
    assert header.strip() == "vendor_id,avg_duration_secs,avg_distance_miles"


def test_csv_export_round_trip(spark, data_root):
    d = os.path.join(data_root, "odd")
    trips = tables.trips(spark, d)
    back = analyses.result_csv_export(spark, d)
    trimmed = trips.select(*[F.trim(F.col(c)).alias(c) if c in ("medallion", "hack_license", "vendor_id", "store_and_fwd_flag") else F.col(c) for c in TRIP_COLUMNS])
    assert_same_rows(back.collect(), trimmed.collect())


def test_csv_sink_replaces_and_keeps_empty_strings(spark):
    # Made-up rows: an empty string, a null and a padded value.
    df = spark.createDataFrame([("", 1), (None, 2), (" x ", 3)], "s string, n int")
    path = os.path.join(_scratch(), "out")
    csv.export_and_reload(df, path)
    back = sorted(csv.export_and_reload(df, path).collect(), key=lambda r: r.n)
    assert len([f for f in os.listdir(path) if f.endswith(".csv")]) >= 1
    assert [r.s for r in back] == ["", None, "x"]


def test_typed_csv_read_binds_by_position(spark):
    # Made-up CSV text with a wrong header, a bad cell and short and long rows.
    path = os.path.join(_scratch(), "in.csv")
    with open(path, "w") as fh:
        fh.write("a,b,c,d\n")
        fh.write("M,H,V,bad,N,2024-10-05 10:00:00,,1,60,1.5,-73.9,40.7,-73.9,40.7\n")
        fh.write("M,H,V,2\n")
        fh.write('M,H,V,3,N,,,1,60,1.5,-73.9,40.7,-73.9,40.7,extra,more\n')
        fh.write('"",H,V,,N,,,,,,,,,\n')
    rows = csv.read_csv(spark, path, TRIP_SCHEMA).collect()
    assert len(rows) == 4
    assert rows[0].rate_code is None and rows[0].trip_distance == 1.5 and rows[0].medallion == "M"
    assert rows[1].rate_code == 2 and rows[1].dropoff_latitude is None
    assert rows[2].rate_code == 3 and rows[2].dropoff_latitude == 40.7
    assert rows[3].rate_code is None


def test_approx_distinct_within_bound(spark, sf01):
    from fareway.functions.calendar import utc_date

    approx = {r.pickup_date: r.approx_drivers for r in analyses.approx_distinct_drivers_per_day(spark, sf01).collect()}
    exact = {
        r.d: r.n
        for r in tables.trips(spark, sf01)
        .where(F.col("pickup_datetime").isNotNull())
        .groupBy(utc_date("pickup_datetime").alias("d"))
        .agg(F.countDistinct("hack_license").alias("n"))
        .collect()
    }
    assert set(approx) == set(exact)
    for d, n in exact.items():
        if n < 20:
            assert approx[d] == n
        else:
            assert abs(approx[d] - n) <= 0.05 * n


def test_approx_quantiles_within_rank_bound(spark, sf01):
    from fareway.operators.cleaning import clean

    got = analyses.approx_distance_quantiles_by_rate(spark, sf01).collect()
    values = {}
    for r in clean(tables.trips(spark, sf01)).select("rate_code", "trip_distance").collect():
        values.setdefault(r.rate_code, []).append(r.trip_distance)
    for r in got:
        xs = values[r.rate_code]
        assert r.trips == len(xs)
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert sum(x < v for x in xs) <= (q + 0.01) * len(xs)
            assert sum(x <= v for x in xs) >= (q - 0.01) * len(xs)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_heavy_hitters_exact_set(spark, data_root, scale):
    d = os.path.join(data_root, scale)
    trips = tables.trips(spark, d)
    n = trips.count()
    counts = trips.groupBy("pickup_longitude", "pickup_latitude").count()
    must = {(r[0], r[1]) for r in counts.where(F.col("count") >= 0.005 * n).collect()}
    allowed = {(r[0], r[1]): r[2] for r in counts.where(F.col("count") >= 0.004 * n).collect()}
    got = analyses.approx_top_pickup_points(spark, d).collect()
    norm = lambda k: tuple("NaN" if isinstance(x, float) and math.isnan(x) else x for x in k)
    got_keys = {norm((r[0], r[1])): r[2] for r in got}
    allowed_n = {norm(k): v for k, v in allowed.items()}
    assert {norm(k) for k in must} <= set(got_keys) <= set(allowed_n)
    for k, v in got_keys.items():
        assert abs(v - allowed_n[k]) <= 0.001 * n


def test_report_folders_hold_the_answers(spark, sf01):
    t, r, e = tables.trips(spark, sf01), tables.rate_codes(spark, sf01), tables.excluded_drivers(spark, sf01)
    out = _scratch()
    jobs.report_job(spark, t, r, e, out)
    vendors = csv.read_csv(spark, os.path.join(out, "q2_avg_stats_by_vendor"), "vendor_id string, avg_duration_secs double, avg_distance_miles double")
    assert_same_rows(vendors.collect(), analyses.vendor_averages(spark, sf01).collect())
    rates = csv.read_csv(spark, os.path.join(out, "q4_distance_by_rate_type"), "rate_name string, total_distance double")
    assert_same_rows(rates.collect(), analyses.distance_by_rate(spark, sf01).collect())
    top = csv.read_csv(spark, os.path.join(out, "q1_top_rush_hour_pickups"), "pickup_longitude double, pickup_latitude double, count bigint")
    assert_same_rows(top.collect(), analyses.rush_hour_hotspots(spark, sf01).collect())


def test_backslashes_and_line_breaks_survive_the_export(spark):
    values = ["\\N", "\\\\N", "\\", "a\nb", 'say "x"', "a,b", "", None]
    df = spark.createDataFrame(list(enumerate(values)), "n int, s string")
    back = csv.export_and_reload(df, os.path.join(_scratch(), "out")).orderBy("n").collect()
    assert [r.s for r in back] == values


def test_one_csv_file_is_read_by_many_tasks(spark):
    path = os.path.join(_scratch(), "in.csv")
    with open(path, "w") as fh:
        fh.write("header\n" + "M,H,V,1,N,2024-10-05 10:00:00,,1,60,1.5,-73.9,40.7,-73.9,40.7\n" * 20_000)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "256k")
    try:
        trips = csv.read_trips(spark, path)
        assert trips.rdd.getNumPartitions() > 3 and trips.count() == 20_000
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_manifest_counts_rows_not_lines(spark, sf01):
    t = tables.trips(spark, sf01).limit(50).withColumn("medallion", F.lit("two\nlines")).withColumn("trip_distance", F.lit(0.0))
    manifest = jobs.report_job(spark, t, tables.rate_codes(spark, sf01), tables.excluded_drivers(spark, sf01), _scratch())
    assert {r.output: r.rows for r in manifest.collect()}["q3_zero_trips_sample"] == 50
