"""Data-quality monitoring of the trip tables and the raw feed.

These reports tell a data team where dirt comes from: which arriving file,
which meter vendor, which kind of inconsistency. Each is one grouped
aggregate or one filter, so it costs a single pass.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareway.operators.cleaning import pass_counts, trip_rules
from fareway.sources.feed import FIELD_COUNT, bad_cell, evaluated_once, fields, line_text, typed_trip_columns
from fareway.schema import TRIP_COLUMNS
from fareway.sqltext import CLEAN_SQL, COMPLETE_SQL, POSITIVE_SQL, RATE_SQL

# Longest plausible average speed, miles per hour.
MAX_MPH = 100.0
# Largest accepted gap, in seconds, between the meter's duration and dropoff minus pickup.
DURATION_SLACK_SECS = 300


def feed_file_summary(lines: DataFrame, late_hours: float = 24.0) -> DataFrame:
    """Per arriving file: lines, data lines, blank lines, quarantined lines by reason, late lines.

    Also the arrival time and the first and last parsed pickup. Each line is
    parsed once; the grouping is one partial aggregate per file.
    """
    text = line_text(F.col("line"))
    prepared = lines.select(
        "file_name", "received_at", "line_no", text.alias("_text"), fields(text).alias("_fields")
    )
    blank = (F.col("line_no") > 1) & F.col("_text").rlike(r"^\s*$")
    data = (F.col("line_no") > 1) & ~blank
    arr = F.col("_fields")
    pickup = typed_trip_columns(arr)[TRIP_COLUMNS.index("pickup_datetime")]
    reason = F.when(data & (F.size(arr) != FIELD_COUNT), F.lit("field_count")).when(data & bad_cell(arr), F.lit("bad_cell"))
    per_line = evaluated_once(
        prepared,
        [
            F.col("file_name"),
            F.col("received_at"),
            data.alias("_data"),
            blank.alias("_blank"),
            reason.alias("_reason"),
            F.when(data, pickup).alias("_pickup"),
        ],
    )
    lateness = F.unix_micros("received_at") - F.unix_micros("_pickup")
    return per_line.groupBy("file_name").agg(
        F.min("received_at").alias("received_at"),
        F.count(F.lit(1)).alias("lines"),
        F.count_if("_data").alias("data_lines"),
        F.count_if("_blank").alias("blank_lines"),
        F.count_if(F.col("_reason") == "field_count").alias("field_count_lines"),
        F.count_if(F.col("_reason") == "bad_cell").alias("bad_cell_lines"),
        F.count_if(lateness > int(late_hours * 3_600_000_000)).alias("late_lines"),
        F.min("_pickup").alias("first_pickup"),
        F.max("_pickup").alias("last_pickup"),
    )


def vendor_cleaning_breakdown(trips: DataFrame) -> DataFrame:
    """Per vendor code as written: rows, rows removed by each cleaning rule, clean rows.

    Rows are charged to the first rule they fail, as in the cleaning funnel.
    """
    rules = trip_rules()
    counts = trips.groupBy("vendor_id").agg(*pass_counts(rules, prefix="_p"))
    return counts.select(
        "vendor_id",
        F.col("_p0").alias("rows"),
        *[(F.col(f"_p{i - 1}") - F.col(f"_p{i}")).alias(name) for i, (name, _) in enumerate(rules, start=1)],
        F.col(f"_p{len(rules)}").alias("clean_rows"),
    )


def implausible_trips(trips: DataFrame) -> DataFrame:
    """Trips whose own fields disagree, with the first reason found.

    ``dropoff_before_pickup``; ``duration_mismatch`` when the meter's
    duration differs from dropoff minus pickup by more than five minutes;
    ``too_fast`` when the average speed exceeds 100 mph. Rows missing the
    needed fields, or with a NaN distance, are not judged.
    """
    elapsed = (F.unix_micros("dropoff_datetime") - F.unix_micros("pickup_datetime")) / 1_000_000
    mph = F.try_divide(F.col("trip_distance"), F.col("trip_time_in_secs") / 3600.0)
    reason = (
        F.when(F.col("dropoff_datetime") < F.col("pickup_datetime"), F.lit("dropoff_before_pickup"))
        .when(F.abs(elapsed - F.col("trip_time_in_secs")) > DURATION_SLACK_SECS, F.lit("duration_mismatch"))
        .when((F.col("trip_time_in_secs") > 0) & ~F.isnan("trip_distance") & (mph > MAX_MPH), F.lit("too_fast"))
    )
    return trips.select(*TRIP_COLUMNS, reason.alias("reason")).where(F.col("reason").isNotNull())


# Expected-result SQL (DuckDB) for the monitoring reports over trips.

VENDOR_CLEANING_BREAKDOWN_SQL = f"""
WITH f AS (
  SELECT vendor_id,
         coalesce({COMPLETE_SQL}, false) AS p1,
         coalesce({POSITIVE_SQL}, false) AS p2,
         coalesce({RATE_SQL}, false) AS p3,
         {CLEAN_SQL} AS p4
  FROM trips)
SELECT vendor_id, count(*) AS rows,
       count(*) - count_if(p1) AS incomplete,
       count_if(p1) - count_if(p1 AND p2) AS not_positive,
       count_if(p1 AND p2) - count_if(p1 AND p2 AND p3) AS rate_out_of_range,
       count_if(p1 AND p2 AND p3) - count_if(p4) AS outside_box,
       count_if(p4) AS clean_rows
FROM f GROUP BY vendor_id
"""

IMPLAUSIBLE_TRIPS_SQL = f"""
SELECT {', '.join(TRIP_COLUMNS)}, reason FROM (
  SELECT *, CASE
    WHEN dropoff_datetime < pickup_datetime THEN 'dropoff_before_pickup'
    WHEN abs((epoch_us(dropoff_datetime) - epoch_us(pickup_datetime)) / 1000000.0 - trip_time_in_secs) > {DURATION_SLACK_SECS}
      THEN 'duration_mismatch'
    WHEN trip_time_in_secs > 0 AND NOT isnan(trip_distance) AND trip_distance / (trip_time_in_secs / 3600.0) > {MAX_MPH} THEN 'too_fast'
  END AS reason
  FROM trips)
WHERE reason IS NOT NULL
"""
