"""Distinct drivers between any two dates, from stored daily sketches."""

import datetime as dt
import tempfile

from pyspark.sql import functions as F

from fareway import analyses
from fareway.operators import sketches


def test_estimates_are_within_five_percent(spark, duck, sf01):
    duck.execute(f"CREATE OR REPLACE VIEW trips AS SELECT * FROM read_parquet('{sf01}/trips.parquet')")
    exact = duck.execute("""
        WITH d AS (SELECT DISTINCT CAST(timezone('UTC', pickup_datetime) AS DATE) AS day, hack_license FROM trips
                   WHERE pickup_datetime IS NOT NULL AND hack_license IS NOT NULL),
        days AS (SELECT DISTINCT day FROM d)
        SELECT a.day, b.day, count(DISTINCT hack_license) FROM days a JOIN days b ON a.day <= b.day JOIN d ON d.day BETWEEN a.day AND b.day
        GROUP BY ALL""").fetchall()
    got = {(r.first_date, r.last_date): r.approx_drivers for r in analyses.approx_drivers_by_date_range(spark, sf01).collect()}
    assert set(got) == {(a, b) for a, b, _ in exact}
    for a, b, n in exact:
        assert abs(got[a, b] - n) <= (0.05 * n if n >= 20 else 0), (a, b, n, got[a, b])


def test_a_new_date_is_added_without_the_older_rows(spark):
    path = tempfile.mkdtemp(prefix="fareway-days-") + "/days"
    rows = [(dt.date(2024, 10, 1 + i % 3), f"D{i % 7}") for i in range(60)] + [(None, "D1"), (dt.date(2024, 10, 1), None), (dt.date(2024, 10, 2), "")]
    df = spark.createDataFrame(rows, "day date, driver string")
    for day in (1, 2, 3, 3):  # the last one comes twice
        sketches.add_daily_sketches(df.where(F.dayofmonth("day") == day), "day", "driver", path)
    got = {(r.first_day.day, r.last_day.day): r.approx_distinct for r in sketches.approx_distinct_in_ranges(spark, path).collect()}
    assert got == {(1, 1): 7, (1, 2): 8, (1, 3): 8, (2, 2): 8, (2, 3): 8, (3, 3): 7}
