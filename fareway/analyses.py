"""Named analyses over a folder of trip tables.

Each function takes a session and the folder holding the Parquet tables
(``trips``, ``rate_codes``, ``excluded_drivers``, ``trip_feed_lines``) and
returns the analysis as a lazy DataFrame. They are the entry points a
scheduler or notebook calls; the logic lives in ``plans``, ``operators``,
``sources`` and ``ml``.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareway.functions.calendar import utc_date, with_time_fields
from fareway.functions.predicates import any_zero, in_hours
from fareway.operators import cleaning, duplicates, profile, sketches
from fareway.ml import features
from fareway.plans import areas, audits, jobs, modelling, monitoring, questions, summaries
from fareway.schema import TRIP_SCHEMA
from fareway.session import fresh_dir
from fareway.sources import csv, feed
from fareway.sources import tables as T
from fareway.sqltext import CLEAN_SQL, RUSH_SQL, ZERO_SQL

log = logging.getLogger(__name__)


# Report questions ---------------------------------------------------------


def rush_hour_hotspots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 100 busiest exact pickup points in pickup hours 17-19 (UTC), uncleaned."""
    return questions.rush_hour_hotspots(T.trips(spark, tables_dir))


def vendor_averages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean duration and distance per vendor code as written, rounded to 2 places."""
    return questions.vendor_averages(T.trips(spark, tables_dir))


def zero_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every trip with no passengers or no distance."""
    return questions.zero_trips(T.trips(spark, tables_dir))


def zero_trip_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row: how many trips have no passengers or no distance."""
    return questions.zero_trip_count(T.trips(spark, tables_dir))


def zero_trips_sample(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Up to 1,000 zero trips, for the report's sample file."""
    return questions.zero_trips_sample(T.trips(spark, tables_dir))


def distance_by_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total miles per named tariff, largest first."""
    return questions.distance_by_rate(T.trips(spark, tables_dir), T.rate_codes(spark, tables_dir))


def longest_trips_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips ranked in the top 3 by distance within their day of month, ties kept."""
    return questions.longest_trips_per_day(T.trips(spark, tables_dir))


def driver_moving_distance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Two-trip moving mean distance of every trip of a driver not on the exclusion list."""
    return questions.driver_moving_distance(T.trips(spark, tables_dir), T.excluded_drivers(spark, tables_dir))


def driver_moving_distance_sample(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Up to 1,000 rows of the moving-distance result, for the report's sample file."""
    return questions.driver_moving_distance_sample(T.trips(spark, tables_dir), T.excluded_drivers(spark, tables_dir))


def cleaned_rush_hour_hotspots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rush-hour hotspots over cleaned trips only, so placeholder points drop out."""
    return questions.cleaned_rush_hour_hotspots(T.trips(spark, tables_dir))


# Filters, joins, orderings ------------------------------------------------


def rush_hour_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips picked up between 17:00:00 and 19:59:59 UTC."""
    return questions.rush_hour_trips(T.trips(spark, tables_dir))


def complete_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips with no null column and no NaN double."""
    return cleaning.clean(T.trips(spark, tables_dir), cleaning.trip_rules()[:1])


def positive_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips whose distance, passenger count and duration are all above zero."""
    return cleaning.clean(T.trips(spark, tables_dir), cleaning.trip_rules()[1:2])


def known_rate_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips with a rate code from 1 to 6."""
    return cleaning.clean(T.trips(spark, tables_dir), cleaning.trip_rules()[2:3])


def in_box_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips that start and end inside the city bounding box."""
    return cleaning.clean(T.trips(spark, tables_dir), cleaning.trip_rules()[3:4])


def clean_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips that pass all four cleaning rules."""
    return cleaning.clean(T.trips(spark, tables_dir))


def cleaning_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows entering cleaning, removed by each rule, and left after each rule."""
    return cleaning.funnel(T.trips(spark, tables_dir))


def trips_with_rate_name(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips with their tariff name; unknown or missing codes drop out."""
    return questions.trips_with_rate_name(T.trips(spark, tables_dir), T.rate_codes(spark, tables_dir))


def trips_without_excluded_drivers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips of drivers not on the exclusion list, plus trips with no driver."""
    return questions.trips_without_excluded_drivers(T.trips(spark, tables_dir), T.excluded_drivers(spark, tables_dir))


def pickup_point_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trip count per exact pickup point over all hours."""
    return questions.pickup_point_counts(T.trips(spark, tables_dir))


def trips_sorted_by_pickup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All trips in one global order by pickup time, null pickups first."""
    return questions.trips_sorted_by_pickup(T.trips(spark, tables_dir))


def longest_trips_top_k(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 100 longest trips by reported distance."""
    return questions.longest_trips_top_k(T.trips(spark, tables_dir))


def rate_code_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips and share of all trips per raw rate code, named where known."""
    return questions.rate_code_counts(T.trips(spark, tables_dir), T.rate_codes(spark, tables_dir))


def trip_time_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every trip with its UTC pickup hour, day of month, weekday and date."""
    return with_time_fields(T.trips(spark, tables_dir))


# Profiles and counts ------------------------------------------------------


def table_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Column names, types and nullability of trips, with row and column counts."""
    return profile.table_profile(T.trips(spark, tables_dir))


def numeric_projection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The int and double columns of trips."""
    return profile.numeric_projection(T.trips(spark, tables_dir))


def numeric_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count, mean, sample stddev, min and max of each numeric trips column."""
    return profile.numeric_summary(T.trips(spark, tables_dir))


def column_null_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nulls, NaNs and empty strings per trips column."""
    return profile.column_null_counts(T.trips(spark, tables_dir))


def duplicate_trip_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trip records occurring more than once, with their copy counts."""
    return duplicates.duplicate_rows(T.trips(spark, tables_dir))


def trip_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All, distinct, rush-hour, zero and clean row counts of trips, from one shuffle."""
    trips = T.trips(spark, tables_dir)
    keep_all = None
    for _, rule in cleaning.trip_rules():
        r = F.coalesce(rule, F.lit(False))
        keep_all = r if keep_all is None else keep_all & r
    return duplicates.counts_with_distinct(
        trips,
        [
            ("rush_hour_rows", in_hours()),
            ("zero_rows", any_zero()),
            ("clean_rows", keep_all),
        ],
    ).select("rows", "distinct_rows", "rush_hour_rows", "zero_rows", "clean_rows")


# Summaries ----------------------------------------------------------------


def hourly_demand(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned trips, mean distance and mean duration per weekday and pickup hour."""
    return summaries.hourly_demand(cleaning.clean(T.trips(spark, tables_dir)))


def daily_trip_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per pickup date: trips, distinct drivers, miles and mean duration."""
    return summaries.daily_trip_summary(T.trips(spark, tables_dir))


def driver_daily_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per driver and pickup date: trips, miles, seconds, first pickup, last dropoff."""
    return summaries.driver_daily_totals(cleaning.clean(T.trips(spark, tables_dir)))


def excluded_driver_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips, miles and last pickup of each listed driver licence."""
    return summaries.excluded_driver_activity(T.trips(spark, tables_dir), T.excluded_drivers(spark, tables_dir))



# Raw feed and CSV ---------------------------------------------------------


def feed_csv_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed trip rows parsed from the raw feed lines, with file name and line number."""
    return feed.scan_feed(T.trip_feed_lines(spark, tables_dir))


def feed_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loads the feed, routing bad lines apart, and returns the quarantine."""
    load = feed.load_feed(T.trip_feed_lines(spark, tables_dir), fresh_dir(spark, "feed-load"))
    log.info("feed load: %(loaded)d lines loaded, %(quarantined)d quarantined", load)
    return feed.quarantined_lines(load)


def feed_resent_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw data lines sent more than once, with copy and file counts."""
    return feed.resent_lines(T.trip_feed_lines(spark, tables_dir))


def late_feed_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw data lines received more than a day after their pickup."""
    return feed.late_lines(T.trip_feed_lines(spark, tables_dir))


def result_csv_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes all trips as a CSV folder and returns them read back."""
    return csv.export_and_reload(T.trips(spark, tables_dir), fresh_dir(spark, "trips-csv"), TRIP_SCHEMA)


# Sketches -----------------------------------------------------------------


def approx_distinct_drivers_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct drivers per pickup date, from HyperLogLog sketches."""
    trips = T.trips(spark, tables_dir).where(F.col("pickup_datetime").isNotNull())
    return sketches.approx_distinct_by(
        trips.select(utc_date("pickup_datetime").alias("pickup_date"), "hack_license"),
        ["pickup_date"],
        "hack_license",
        "approx_drivers",
    )


def approx_drivers_by_date_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct drivers between each two pickup dates, from one stored sketch per date."""
    path = fresh_dir(spark, "daily-drivers")
    dated = T.trips(spark, tables_dir).select(utc_date("pickup_datetime").alias("pickup_date"), "hack_license")
    sketches.add_daily_sketches(dated, "pickup_date", "hack_license", path)
    ranges = sketches.approx_distinct_in_ranges(spark, path)
    return ranges.select(F.col("first_day").alias("first_date"), F.col("last_day").alias("last_date"),
                         F.col("approx_distinct").alias("approx_drivers"))


def approx_distance_quantiles_by_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile distance per tariff code."""
    return sketches.approx_quantiles_by(
        cleaning.clean(T.trips(spark, tables_dir)),
        ["rate_code"],
        "trip_distance",
        {"p50": 0.5, "p90": 0.9, "p99": 0.99},
    )


def approx_top_pickup_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pickup points holding at least 0.5% of all trips, with their counts."""
    return sketches.heavy_hitters(T.trips(spark, tables_dir), ["pickup_longitude", "pickup_latitude"], 0.005)



# Features, split, metrics and models --------------------------------------


def duration_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training rows for the trip-duration models."""
    return features.duration_features(cleaning.clean(T.trips(spark, tables_dir)))


def rate_label_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Class label per tariff code, most frequent code first."""
    return features.rate_label_index(cleaning.clean(T.trips(spark, tables_dir)))


def rate_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training rows for the tariff classifiers."""
    return features.rate_features(cleaning.clean(T.trips(spark, tables_dir)))


def train_test_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned trips with a repeatable 80/20 side."""
    return modelling.train_test_split(T.trips(spark, tables_dir))


def regression_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """RMSE and R-squared of a fixed duration rule, as a check of the metrics."""
    return modelling.rule_regression_metrics(T.trips(spark, tables_dir))


def classification_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accuracy and weighted F1, precision, recall of a fixed tariff rule."""
    return modelling.rule_classification_metrics(T.trips(spark, tables_dir))


def duration_least_squares_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Least-squares coefficients of duration over all cleaned trips."""
    return modelling.duration_least_squares_fit(spark, T.trips(spark, tables_dir))


def duration_linear_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hold-out scores of a linear regression of duration."""
    return modelling.single_model(spark, T.trips(spark, tables_dir), "regression", "linear")


def duration_tree_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hold-out scores of a regression tree of duration."""
    return modelling.single_model(spark, T.trips(spark, tables_dir), "regression", "tree")


def duration_forest_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hold-out scores of a 20-tree random forest of duration."""
    return modelling.single_model(spark, T.trips(spark, tables_dir), "regression", "forest")


def rate_logistic_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hold-out scores of a multinomial logistic regression of the tariff."""
    return modelling.single_model(spark, T.trips(spark, tables_dir), "classification", "logistic")


def rate_tree_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hold-out scores of a classification tree of the tariff."""
    return modelling.single_model(spark, T.trips(spark, tables_dir), "classification", "tree")


def rate_forest_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hold-out scores of a 20-tree random forest of the tariff."""
    return modelling.single_model(spark, T.trips(spark, tables_dir), "classification", "forest")


def duration_forest_tuning(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Four sizes of the duration forest compared by cross-validation; the best one is saved and scored."""
    return modelling.duration_forest_tuning(spark, T.trips(spark, tables_dir), fresh_dir(spark, "duration-forest"))


def tariff_repair(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every trip with its expected tariff, and missing or unknown codes filled in with it."""
    return modelling.tariff_repair(spark, T.trips(spark, tables_dir), fresh_dir(spark, "tariff-tree"))


def score_holdout(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hold-out duration rows with the linear model's prediction."""
    return modelling.score_holdout(T.trips(spark, tables_dir))


def compare_regressors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hold-out RMSE and R-squared of the three duration models side by side."""
    return modelling.compare_regressors(spark, T.trips(spark, tables_dir))


def compare_classifiers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hold-out accuracy, F1, precision and recall of the three tariff models."""
    return modelling.compare_classifiers(spark, T.trips(spark, tables_dir))


# Jobs ---------------------------------------------------------------------


def model_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The model comparison job: both tasks, six models, long-format scores."""
    return modelling.model_job(spark, T.trips(spark, tables_dir))


def report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs the report into a fresh folder under the shared folder; returns the manifest."""
    return jobs.report_job(
        spark,
        T.trips(spark, tables_dir),
        T.rate_codes(spark, tables_dir),
        T.excluded_drivers(spark, tables_dir),
        fresh_dir(spark, "report"),
    )



# Areas ----------------------------------------------------------------------


def airport_trip_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per airport and pickup hour: trips starting or ending there and their share of the hour's trips."""
    return areas.airport_trip_share(T.trips(spark, tables_dir), T.read_table(spark, tables_dir, "airport_zones"))


def area_travel_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips, median duration and mean distance between each two city areas, over cleaned trips."""
    return areas.area_travel_times(cleaning.clean(T.trips(spark, tables_dir)))


def demand_forecast_backtest(spark: SparkSession, tables_dir: str, first_day: dt.date = dt.date(2024, 10, 25)) -> DataFrame:
    """Forecast and actual hourly pickups of each city area in the week from ``first_day``."""
    return areas.pickup_forecast(T.trips(spark, tables_dir), first_day)


def next_fare_wait(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per dropoff area and hour, how long cabs wait for their next fare."""
    return areas.next_fare_wait(T.trips(spark, tables_dir))


def busy_pickup_areas(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The city's natural pickup areas: busy grid cells joined to their busy neighbours."""
    return areas.busy_pickup_areas(T.trips(spark, tables_dir))


# Audits ---------------------------------------------------------------------


def shared_licences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licences in use in two cabs at the same time, with how often."""
    return audits.shared_licences(T.trips(spark, tables_dir))


def tariff_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per driver, trips charged at an airport or out-of-town tariff that went to no such place."""
    return audits.tariff_audit(T.trips(spark, tables_dir), T.read_table(spark, tables_dir, "airport_zones"))


# Monitoring and shifts -----------------------------------------------------


def driver_shifts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned trips of each driver split into shifts at idle gaps over four hours."""
    return summaries.driver_shifts(cleaning.clean(T.trips(spark, tables_dir)))


def cab_daily_service(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per cab and pickup date over cleaned trips: trips, drivers and busy seconds."""
    return summaries.cab_daily_service(cleaning.clean(T.trips(spark, tables_dir)))


def rate_code_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per pickup date, each raw rate code's trips and share of the day's trips."""
    return summaries.rate_code_drift(T.trips(spark, tables_dir))


def driver_idle_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per driver and pickup date over cleaned trips: busy and idle seconds within shifts."""
    return summaries.driver_idle_time(cleaning.clean(T.trips(spark, tables_dir)))


def feed_file_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per arriving file: lines, data, blank, quarantined and late lines."""
    return monitoring.feed_file_summary(T.trip_feed_lines(spark, tables_dir))


def vendor_cleaning_breakdown(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per vendor code: rows removed by each cleaning rule, and clean rows."""
    return monitoring.vendor_cleaning_breakdown(T.trips(spark, tables_dir))


def implausible_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips whose timestamps, duration and distance disagree, with the reason."""
    return monitoring.implausible_trips(T.trips(spark, tables_dir))


# Expected-result SQL (DuckDB) for the composed counts.

TRIP_COUNTS_SQL = f"""
SELECT count(*) AS rows,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM trips)) AS distinct_rows,
       count_if({RUSH_SQL}) AS rush_hour_rows,
       count_if({ZERO_SQL}) AS zero_rows,
       count_if({CLEAN_SQL}) AS clean_rows
FROM trips
"""
