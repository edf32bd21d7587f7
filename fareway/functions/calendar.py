"""Calendar fields of a timestamp, always in UTC.

Spark's ``hour``/``dayofmonth`` follow the session time zone. Trip times are
UTC instants, so these helpers work from the epoch offset instead and give
the same answer under any session zone. All are built-in expressions and
stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_DAY = 86_400_000_000
_MICROS_PER_HOUR = 3_600_000_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar date of ``ts``."""
    micros = F.unix_micros(_col(ts))
    days = ((micros - F.pmod(micros, F.lit(_MICROS_PER_DAY))) / _MICROS_PER_DAY).cast("int")
    return F.date_from_unix_date(days)


def utc_hour(ts: Column | str) -> Column:
    """Hour of day in UTC, 0 to 23."""
    micros = F.unix_micros(_col(ts))
    return (F.pmod(micros, F.lit(_MICROS_PER_DAY)) / _MICROS_PER_HOUR).cast("int")


def utc_day_of_month(ts: Column | str) -> Column:
    """Day of month in UTC, 1 to 31."""
    return F.dayofmonth(utc_date(ts))


def utc_day_of_week(ts: Column | str) -> Column:
    """Day of week in UTC: Sunday 1, Monday 2, up to Saturday 7."""
    return F.dayofweek(utc_date(ts))


def with_time_fields(df, ts: str = "pickup_datetime"):
    """Adds ``pickup_hour``, ``day_of_month``, ``day_of_week`` and ``pickup_date``."""
    date = utc_date(ts)
    return df.select(
        "*",
        utc_hour(ts).alias("pickup_hour"),
        F.dayofmonth(date).alias("day_of_month"),
        F.dayofweek(date).alias("day_of_week"),
        date.alias("pickup_date"),
    )


# Expected-result SQL (DuckDB) for the calendar fields of every trip.
TRIP_TIME_FIELDS_SQL = """
SELECT *, hour(timezone('UTC', pickup_datetime)) AS pickup_hour,
       day(timezone('UTC', pickup_datetime)) AS day_of_month,
       dayofweek(timezone('UTC', pickup_datetime)) + 1 AS day_of_week,
       CAST(timezone('UTC', pickup_datetime) AS DATE) AS pickup_date
FROM trips
"""
