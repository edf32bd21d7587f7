"""Every query with a fully determined result equals its expected-result SQL (DuckDB)."""

import pytest

from fareway import analyses
from fareway.functions import calendar
from fareway.operators import cleaning, duplicates, profile
from fareway.plans import areas, audits, monitoring, questions, summaries

from helpers import assert_same_rows, register_views

# name -> (analysis, expected-result SQL, whether row order is part of the result)
CASES = {
    "rush_hour_hotspots": (analyses.rush_hour_hotspots, questions.RUSH_HOUR_HOTSPOTS_SQL, True),
    "cleaned_rush_hour_hotspots": (analyses.cleaned_rush_hour_hotspots, questions.CLEANED_RUSH_HOUR_HOTSPOTS_SQL, True),
    "vendor_averages": (analyses.vendor_averages, questions.VENDOR_AVERAGES_SQL, False),
    "zero_trips": (analyses.zero_trips, questions.ZERO_TRIPS_SQL, False),
    "zero_trip_count": (analyses.zero_trip_count, questions.ZERO_TRIP_COUNT_SQL, False),
    "distance_by_rate": (analyses.distance_by_rate, questions.DISTANCE_BY_RATE_SQL, True),
    "longest_trips_per_day": (analyses.longest_trips_per_day, questions.LONGEST_TRIPS_PER_DAY_SQL, False),
    "driver_moving_distance": (analyses.driver_moving_distance, questions.DRIVER_MOVING_DISTANCE_SQL, False),
    "rush_hour_trips": (analyses.rush_hour_trips, questions.RUSH_HOUR_TRIPS_SQL, False),
    "trips_with_rate_name": (analyses.trips_with_rate_name, questions.TRIPS_WITH_RATE_NAME_SQL, False),
    "trips_without_excluded_drivers": (analyses.trips_without_excluded_drivers, questions.TRIPS_WITHOUT_EXCLUDED_DRIVERS_SQL, False),
    "pickup_point_counts": (analyses.pickup_point_counts, questions.PICKUP_POINT_COUNTS_SQL, False),
    "longest_trips_top_k": (analyses.longest_trips_top_k, questions.LONGEST_TRIPS_TOP_K_SQL, True),
    "rate_code_counts": (analyses.rate_code_counts, questions.RATE_CODE_COUNTS_SQL, False),
    "complete_trips": (analyses.complete_trips, cleaning.COMPLETE_TRIPS_SQL, False),
    "positive_trips": (analyses.positive_trips, cleaning.POSITIVE_TRIPS_SQL, False),
    "known_rate_trips": (analyses.known_rate_trips, cleaning.KNOWN_RATE_TRIPS_SQL, False),
    "in_box_trips": (analyses.in_box_trips, cleaning.IN_BOX_TRIPS_SQL, False),
    "clean_trips": (analyses.clean_trips, cleaning.CLEAN_TRIPS_SQL, False),
    "cleaning_funnel": (analyses.cleaning_funnel, cleaning.CLEANING_FUNNEL_SQL, False),
    "numeric_projection": (analyses.numeric_projection, profile.NUMERIC_PROJECTION_SQL, False),
    "numeric_summary": (analyses.numeric_summary, profile.NUMERIC_SUMMARY_SQL, False),
    "column_null_counts": (analyses.column_null_counts, profile.COLUMN_NULL_COUNTS_SQL, False),
    "duplicate_trip_rows": (analyses.duplicate_trip_rows, duplicates.DUPLICATE_TRIP_ROWS_SQL, False),
    "trip_counts": (analyses.trip_counts, analyses.TRIP_COUNTS_SQL, False),
    "trip_time_fields": (analyses.trip_time_fields, calendar.TRIP_TIME_FIELDS_SQL, False),
    "hourly_demand": (analyses.hourly_demand, summaries.HOURLY_DEMAND_SQL, False),
    "daily_trip_summary": (analyses.daily_trip_summary, summaries.DAILY_TRIP_SUMMARY_SQL, False),
    "driver_daily_totals": (analyses.driver_daily_totals, summaries.DRIVER_DAILY_TOTALS_SQL, False),
    "excluded_driver_activity": (analyses.excluded_driver_activity, summaries.EXCLUDED_DRIVER_ACTIVITY_SQL, False),
    "driver_shifts": (analyses.driver_shifts, summaries.DRIVER_SHIFTS_SQL, False),
    "driver_idle_time": (analyses.driver_idle_time, summaries.DRIVER_IDLE_TIME_SQL, False),
    "cab_daily_service": (analyses.cab_daily_service, summaries.CAB_DAILY_SERVICE_SQL, False),
    "rate_code_drift": (analyses.rate_code_drift, summaries.RATE_CODE_DRIFT_SQL, False),
    "airport_trip_share": (analyses.airport_trip_share, areas.AIRPORT_TRIP_SHARE_SQL, False),
    "area_travel_times": (analyses.area_travel_times, areas.AREA_TRAVEL_TIMES_SQL, False),
    "demand_forecast_backtest": (analyses.demand_forecast_backtest, areas.PICKUP_FORECAST_SQL, False),
    "busy_pickup_areas": (analyses.busy_pickup_areas, areas.BUSY_PICKUP_AREAS_SQL, False),
    "next_fare_wait": (analyses.next_fare_wait, areas.NEXT_FARE_WAIT_SQL, False),
    "shared_licences": (analyses.shared_licences, audits.SHARED_LICENCES_SQL, False),
    "tariff_audit": (analyses.tariff_audit, audits.TARIFF_AUDIT_SQL, False),
    "vendor_cleaning_breakdown": (analyses.vendor_cleaning_breakdown, monitoring.VENDOR_CLEANING_BREAKDOWN_SQL, False),
    "implausible_trips": (analyses.implausible_trips, monitoring.IMPLAUSIBLE_TRIPS_SQL, False),
}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_expected_sql(spark, duck, data_root, name, scale):
    import os

    tables_dir = os.path.join(data_root, scale)
    fn, sql, ordered = CASES[name]
    register_views(duck, tables_dir)
    got = fn(spark, tables_dir).collect()
    want = duck.execute(sql).fetchall()
    assert_same_rows(got, want, ordered=ordered)
