"""The physical plans use the intended strategies."""

from fareway import analyses


def plan(df) -> str:
    spark = df.sparkSession
    spark.conf.set("spark.sql.maxMetadataStringLength", "100000")
    try:
        return df._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")


def test_lookup_joins_broadcast(spark, sf01):
    assert "BroadcastHashJoin" in plan(analyses.distance_by_rate(spark, sf01))
    p = plan(analyses.trips_without_excluded_drivers(spark, sf01))
    assert "BroadcastHashJoin" in p and "LeftAnti" in p


def test_per_day_top_n_limits_before_shuffle(spark, sf01):
    p = plan(analyses.longest_trips_per_day(spark, sf01))
    assert p.count("WindowGroupLimit") >= 2


def test_top_k_is_take_ordered(spark, sf01):
    assert "TakeOrderedAndProject" in plan(analyses.rush_hour_hotspots(spark, sf01))
    assert "TakeOrderedAndProject" in plan(analyses.longest_trips_top_k(spark, sf01))


def test_funnel_scans_once(spark, sf01):
    assert plan(analyses.cleaning_funnel(spark, sf01)).count("FileScan") == 1


def test_filters_reach_the_scan(spark, sf01):
    p = plan(analyses.positive_trips(spark, sf01))
    assert "PushedFilters" in p and "GreaterThan(trip_distance,0.0)" in p


def test_columns_are_pruned(spark, sf01):
    p = plan(analyses.vendor_averages(spark, sf01))
    assert "ReadSchema: struct<vendor_id:string,trip_time_in_secs:int,trip_distance:double>" in p


def test_driver_scans_share_one_shuffle(spark, sf01):
    p = plan(analyses.driver_shifts(spark, sf01))
    assert p.count("Exchange hashpartitioning") == 1
    assert "hashpartitioning(hack_license" in p
