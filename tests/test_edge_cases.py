"""Small hand-built inputs for the semantic corners of each operator."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from fareway.functions.calendar import utc_day_of_week
from fareway.functions.numeric import mean_of_pair, round_half_up
from fareway.functions.predicates import any_zero, in_box, in_hours, is_complete
from fareway.ml.features import rate_label_index
from fareway.ml.metrics import classification_metrics, regression_metrics
from fareway.operators.cleaning import clean, funnel
from fareway.operators.sequence import with_previous_value
from fareway.plans import questions
from fareway.schema import TRIP_COLUMNS, TRIP_SCHEMA

# Made-up trip values for the tests; each case changes a few of them.
BASE = {
    "medallion": "M1",
    "hack_license": "D1",
    "vendor_id": "CMB",
    "rate_code": 1,
    "store_and_fwd_flag": "N",
    "pickup_datetime": dt.datetime(2024, 10, 5, 12, 0, 0),
    "dropoff_datetime": dt.datetime(2024, 10, 5, 12, 10, 0),
    "passenger_count": 1,
    "trip_time_in_secs": 600,
    "trip_distance": 2.5,
    "pickup_longitude": -73.98,
    "pickup_latitude": 40.75,
    "dropoff_longitude": -73.97,
    "dropoff_latitude": 40.76,
}


def trips(spark, *changes):
    rows = [tuple({**BASE, **c}[k] for k in TRIP_COLUMNS) for c in changes]
    return spark.createDataFrame(rows, TRIP_SCHEMA)


def test_rush_hours_bounds(spark):
    times = [dt.datetime(2024, 10, 5, 16, 59, 59), dt.datetime(2024, 10, 5, 17), dt.datetime(2024, 10, 5, 19, 59, 59), dt.datetime(2024, 10, 5, 20), None]
    df = trips(spark, *[{"pickup_datetime": t} for t in times])
    kept = [r.pickup_datetime for r in df.where(in_hours()).collect()]
    assert sorted(kept) == [times[1], times[2]]


def test_any_zero_three_valued(spark):
    df = trips(spark, *[{"passenger_count": p, "trip_distance": d} for p, d in [(0, None), (1, None), (1, 0.0), (1, -1.0)]])
    kept = sorted((r.passenger_count, r.trip_distance) for r in df.where(any_zero()).collect())
    assert kept == [(0, None), (1, 0.0)]


def test_complete_drops_nan_and_null(spark):
    df = trips(spark, {"trip_distance": float("nan")}, {"trip_distance": 1.0}, {"trip_distance": None})
    assert [r.trip_distance for r in df.where(is_complete(TRIP_SCHEMA)).collect()] == [1.0]


def test_box_edges(spark):
    inside = [
        {"pickup_latitude": 40.49}, {"pickup_latitude": 40.91}, {"pickup_longitude": -74.25}, {"pickup_longitude": -73.70},
        {"dropoff_latitude": 40.49}, {"dropoff_longitude": -73.70},
    ]
    outside = [{"pickup_latitude": 40.9100001}, {"dropoff_longitude": -73.6999}, {"pickup_latitude": float("nan")}, {"dropoff_latitude": None}]
    df = trips(spark, *inside, *outside)
    assert df.where(in_box()).count() == len(inside)


def test_funnel_charges_first_failed_rule(spark):
    df = trips(spark, {"store_and_fwd_flag": None, "trip_distance": 0.0}, {"trip_distance": 0.0}, {"rate_code": 7}, {"pickup_latitude": 0.0}, {})
    rows = {r.rule: (r.removed, r.remaining) for r in funnel(df).collect()}
    assert rows == {"input": (0, 5), "incomplete": (1, 4), "not_positive": (1, 3), "rate_out_of_range": (1, 2), "outside_box": (1, 1)}
    assert clean(clean(df)).count() == clean(df).count() == 1


def test_unknown_rate_codes_drop_out(spark):
    rates = spark.createDataFrame([(1, "Standard"), (2, "JFK")], "rate_code int, rate_name string")
    df = trips(spark, *[{"rate_code": c} for c in (0, 1, 7, None)])
    assert [r.rate_code for r in questions.trips_with_rate_name(df, rates).collect()] == [1]


def test_null_driver_is_kept_and_key_first(spark):
    excluded = spark.createDataFrame([("D1",)], "hack_license string")
    df = trips(spark, {"hack_license": None}, {"hack_license": "D1"}, {"hack_license": "d1"})
    out = questions.trips_without_excluded_drivers(df, excluded)
    assert out.columns[0] == "hack_license"
    assert sorted(r.hack_license or "" for r in out.collect()) == ["", "d1"]


def test_rank_ties_keep_extra_rows(spark):
    df = trips(spark, *[{"trip_distance": d} for d in (9.0, 8.0, 7.0, 7.0, 6.0, None)])
    ranks = sorted((r.rank, r.trip_distance) for r in questions.longest_trips_per_day(df).collect())
    assert ranks == [(1, 9.0), (2, 8.0), (3, 7.0), (3, 7.0)]


def test_day_of_month_groups_months_together(spark):
    df = trips(spark, {"pickup_datetime": dt.datetime(2024, 1, 5, 1), "trip_distance": 1.0}, {"pickup_datetime": dt.datetime(2024, 2, 5, 1), "trip_distance": 2.0})
    ranks = {r.trip_distance: r.rank for r in questions.longest_trips_per_day(df, n=1).collect()}
    assert ranks == {2.0: 1}


def test_moving_mean_with_nulls(spark):
    excluded = spark.createDataFrame([], "hack_license string")
    ds = [1.0, 3.0, None, None, 5.0]
    df = trips(spark, *[{"trip_distance": d, "pickup_datetime": dt.datetime(2024, 10, 5, 1, i)} for i, d in enumerate(ds)])
    got = [r.sliding_avg_distance for r in questions.driver_moving_distance(df, excluded).orderBy("pickup_datetime").collect()]
    assert got == [1.0, 2.0, 3.0, None, 5.0]


def test_moving_mean_ties_independent_of_layout(spark):
    excluded = spark.createDataFrame([], "hack_license string")
    same = dt.datetime(2024, 10, 5, 1, 0)
    df = trips(spark, *[{"pickup_datetime": same, "trip_distance": float(d), "medallion": f"M{d}"} for d in range(8)])
    a = sorted(tuple(r) for r in questions.driver_moving_distance(df, excluded).collect())
    b = sorted(tuple(r) for r in questions.driver_moving_distance(df.repartition(5), excluded).collect())
    assert a == b


def test_hot_keys_split_into_segments(spark):
    """The segmented path for hot keys gives exactly the plain window's answer."""
    rows = []
    for i in range(400):
        rows.append({"hack_license": "HOT" if i % 4 else None if i % 8 == 0 else "COLD", "trip_distance": float(i % 37) if i % 11 else None,
                     "pickup_datetime": dt.datetime(2024, 10, 5, (i * 7) % 24, (i * 13) % 60) if i % 29 else None, "medallion": f"M{i % 5}"})
    df = trips(spark, *rows)
    order = ["pickup_datetime"] + [c for c in TRIP_COLUMNS if c not in ("hack_license", "pickup_datetime")]
    plain = with_previous_value(df, "hack_license", order, "trip_distance", "prev", hot_min_rows=10**9)
    split = with_previous_value(df, "hack_license", order, "trip_distance", "prev", hot_min_rows=10)
    canon = lambda d: sorted((tuple("NaN" if isinstance(v, float) and math.isnan(v) else v for v in r) for r in d.collect()), key=str)
    assert canon(plain) == canon(split)


def test_calendar_and_rounding(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 1, 7, 12),)], "t timestamp")
    assert df.select(utc_day_of_week("t")).first()[0] == 1
    one = spark.range(1).select(
        round_half_up(F.lit(1.005)).alias("r"),
        mean_of_pair(F.lit(1.0), F.lit(1.01)).alias("m"),
        mean_of_pair(F.lit(float("nan")), F.lit(1.0)).alias("n"),
        mean_of_pair(F.lit(None).cast("double"), F.lit(None).cast("double")).alias("z"),
    ).first()
    assert one.r == 1.01 and one.m == 1.01 and math.isnan(one.n) and one.z is None


def test_label_index_order(spark):
    df = spark.createDataFrame([(2,), (10,), (5,), (5,)], "rate_code int")
    got = [r.rate_code for r in rate_label_index(df).orderBy("label").collect()]
    assert got == [5, 10, 2]


def test_constant_label_r2_is_null(spark):
    df = spark.createDataFrame([(5.0, 4.0), (5.0, 6.0)], "label double, prediction double")
    r = regression_metrics(df).first()
    assert r.rows == 2 and r.rmse == 1.0 and r.r2 is None
    empty = regression_metrics(df.limit(0)).first()
    assert empty.rmse is None and empty.r2 is None


def test_weighted_classification_metrics(spark):
    pairs = [(0, 0)] * 3 + [(0, 1), (1, 1), (1, 0), (2, 0), (2, 1)]
    df = spark.createDataFrame([(float(a), float(b)) for a, b in pairs], "label double, prediction double")
    r = classification_metrics(df).first()
    assert r.accuracy == pytest.approx(0.5)
    assert r.weighted_f1 == pytest.approx(0.43333, abs=1e-4)
    assert r.weighted_precision == pytest.approx(0.38333, abs=1e-4)
    assert r.weighted_recall == pytest.approx(0.5)


def test_running_sum_hot_path_matches_plain(spark):
    from fareway.operators.sequence import with_running_sum

    rows = [
        {"hack_license": "HOT" if i % 3 else None, "trip_time_in_secs": (i * 7) % 5 if i % 13 else None,
         "pickup_datetime": dt.datetime(2024, 10, 5, (i * 5) % 24, (i * 11) % 60) if i % 31 else None}
        for i in range(300)
    ]
    df = trips(spark, *rows)
    order = ["pickup_datetime"] + [c for c in TRIP_COLUMNS if c not in ("hack_license", "pickup_datetime")]
    plain = with_running_sum(df, "hack_license", order, "trip_time_in_secs", "s", hot_min_rows=10**9)
    split = with_running_sum(df, "hack_license", order, "trip_time_in_secs", "s", hot_min_rows=10)
    assert sorted(map(str, plain.collect())) == sorted(map(str, split.collect()))


def test_driver_shifts_hot_path_matches_plain(spark, sf01):
    from fareway.operators.cleaning import clean
    from fareway.plans.summaries import driver_shifts
    from fareway.sources import tables

    cleaned = clean(tables.trips(spark, sf01))
    plain = driver_shifts(cleaned)
    split = driver_shifts(cleaned, hot_min_rows=50)
    assert sorted(map(str, plain.collect())) == sorted(map(str, split.collect()))


def test_rate_lookup_equals_table(spark, sf01):
    from fareway.sources import tables
    from fareway.sources.lookups import rate_lookup

    assert sorted(rate_lookup(spark).collect()) == sorted(tables.rate_codes(spark, sf01).collect())


def test_null_feature_is_an_error(spark):
    from fareway.ml import models

    # Made-up training rows, one with a null feature.
    rows = [([1.0, 2.0], 3.0), ([2.0, None], 4.0), ([3.0, 1.0], 5.0)]
    df = spark.createDataFrame(rows, "features array<double>, label double")
    with pytest.raises(Exception):
        models.fit(models.regressors()["linear"](), df)


def test_split_methods(spark, sf01):
    from fareway.ml.split import split
    from fareway.sources import tables

    df = tables.trips(spark, sf01)
    for method in ("hash", "random"):
        train, test = split(df, method=method)
        assert train.count() + test.count() == df.count()


def test_moving_distance_hot_path_on_real_data(spark, sf01):
    """The shared default licence taken as a hot key gives the same answer."""
    from fareway.sources import tables

    t, e = tables.trips(spark, sf01), tables.excluded_drivers(spark, sf01)
    plain = questions.driver_moving_distance(t, e)
    split = questions.driver_moving_distance(t, e, hot_min_rows=200)
    canon = lambda d: sorted(map(str, d.collect()))
    assert canon(plain) == canon(split)


def test_calendar_day_partition(spark):
    from fareway.functions.calendar import utc_date

    df = trips(spark, {"pickup_datetime": dt.datetime(2024, 1, 5, 1), "trip_distance": 1.0}, {"pickup_datetime": dt.datetime(2024, 2, 5, 1), "trip_distance": 2.0})
    ranks = {r.trip_distance: r.rank for r in questions.longest_trips_per_day(df, n=1, partition=utc_date("pickup_datetime")).collect()}
    assert ranks == {1.0: 1, 2.0: 1}


def test_previous_max_hot_path_matches_plain(spark):
    from fareway.operators.sequence import with_previous_max

    rows = [
        {"medallion": "HOT" if i % 3 else None, "dropoff_datetime": dt.datetime(2024, 10, 5, (i * 3) % 24, (i * 7) % 60) if i % 17 else None,
         "pickup_datetime": dt.datetime(2024, 10, 5, (i * 5) % 24, (i * 11) % 60) if i % 31 else None}
        for i in range(300)
    ]
    df = trips(spark, *rows)
    order = ["pickup_datetime"] + [c for c in TRIP_COLUMNS if c not in ("medallion", "pickup_datetime")]
    plain = with_previous_max(df, "medallion", order, "dropoff_datetime", "m", hot_min_rows=10**9)
    split = with_previous_max(df, "medallion", order, "dropoff_datetime", "m", hot_min_rows=10)
    assert sorted(map(str, plain.collect())) == sorted(map(str, split.collect()))


def test_cab_service_hot_path_on_real_data(spark, sf01):
    from fareway.operators.cleaning import clean
    from fareway.plans.summaries import cab_daily_service
    from fareway.sources import tables

    cleaned = clean(tables.trips(spark, sf01))
    plain = cab_daily_service(cleaned)
    split = cab_daily_service(cleaned, hot_min_rows=50)
    canon = lambda d: sorted((r.medallion, r.pickup_date, r.trips, r.drivers, round(r.busy_secs, 6)) for r in d.collect())
    assert canon(plain) == canon(split)


def test_large_null_driver_without_pickups_is_split(spark):
    """No segment holds more than the bound, whatever the driver or pickup time."""
    from fareway.operators.sequence import segments

    rows = [{"hack_license": None, "pickup_datetime": None, "medallion": f"M{i % 3}", "trip_distance": float(i % 5)} for i in range(3000)]
    df = trips(spark, *rows)
    order = ["pickup_datetime"] + [c for c in TRIP_COLUMNS if c not in ("hack_license", "pickup_datetime")]
    split, is_hot = segments(df, "hack_license", order, hot_min_rows=500)
    assert is_hot is not None
    sizes = [r["count"] for r in split.groupBy("_segment").count().collect()]
    assert sum(sizes) == 3000 and max(sizes) <= 500


def test_pair_mean_rounds_the_text_of_the_mean(spark):
    from fareway.functions.numeric import mean_of_pair

    pairs = [(2.82, 1.87, 2.34), (1.0, 1.01, 1.01), (0.0049999999999999, None, 0.0), (None, 1.005, 1.01), (None, None, None)]
    df = spark.createDataFrame(pairs, "a double, b double, want double")
    assert all(r.got == r.want for r in df.select(mean_of_pair(F.col("a"), F.col("b")).alias("got"), "want").collect())


def test_a_long_trip_keeps_the_driver_busy(spark):
    from fareway.plans.summaries import driver_idle_time, driver_shifts

    at = lambda h, m=0: dt.datetime(2024, 10, 5, h, m, tzinfo=dt.timezone.utc)
    spans = [(at(8), at(14)), (at(8, 10), at(8, 20)), (at(13), at(13, 10)), (at(14, 30), at(15)), (at(20), at(21))]
    df = trips(spark, *[{"pickup_datetime": a, "dropoff_datetime": b, "medallion": f"M{i}"} for i, (a, b) in enumerate(spans)])
    assert sorted((r.shift_no, r.trips) for r in driver_shifts(df).collect()) == [(1, 4), (2, 1)]
    day = driver_idle_time(df).first()
    assert (day.busy_secs, day.idle_secs) == (7.5 * 3600, 1800)


def test_counts_of_an_empty_table_are_zero(spark):
    from fareway.operators.duplicates import counts_with_distinct

    assert counts_with_distinct(trips(spark).limit(0)).first()["rows"] == 0


def test_sketches_count_empty_strings_and_keep_days_of_nulls(spark):
    from fareway.operators.sketches import approx_distinct_by

    df = spark.createDataFrame([(1, ""), (1, "a"), (2, None)], "day int, who string")
    assert {tuple(r) for r in approx_distinct_by(df, ["day"], "who", "n").collect()} == {(1, 2.0), (2, 0.0)}


def test_a_nan_distance_is_not_too_fast(spark):
    from fareway.plans.monitoring import implausible_trips

    df = trips(spark, {"trip_distance": float("nan")}, {"trip_distance": 900.0})
    assert [r.trip_distance for r in implausible_trips(df).collect() if r.reason == "too_fast"] == [900.0]
