"""Named row predicates used by filters, cleaning rules and counts.

Each returns a boolean Column in SQL three-valued logic; ``where`` drops rows
for which it is false or null. Plain comparisons on stored columns reach the
Parquet scan as pushed filters.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fareway.functions.calendar import utc_hour
from fareway.schema import CITY_BOX, RATE_CODE_RANGE, RUSH_HOURS


def _all(preds: Iterable[Column]) -> Column:
    out = None
    for p in preds:
        out = p if out is None else (out & p)
    return F.lit(True) if out is None else out


def in_hours(ts: str = "pickup_datetime", lo: int = RUSH_HOURS[0], hi: int = RUSH_HOURS[1]) -> Column:
    """The UTC hour of ``ts`` lies in ``[lo, hi]``; a null time is not kept."""
    return utc_hour(ts).between(lo, hi)


def any_zero(cols: Sequence[str] = ("passenger_count", "trip_distance")) -> Column:
    """At least one of ``cols`` equals 0; a null side neither keeps nor drops."""
    out = None
    for c in cols:
        p = F.col(c) == 0
        out = p if out is None else (out | p)
    return out


def is_complete(schema: T.StructType, cols: Sequence[str] | None = None) -> Column:
    """No listed column is null and no listed double column is NaN."""
    names = list(cols) if cols is not None else [f.name for f in schema.fields]
    types = {f.name: f.dataType for f in schema.fields}
    preds = []
    for name in names:
        preds.append(F.col(name).isNotNull())
        if isinstance(types[name], (T.DoubleType, T.FloatType)):
            preds.append(~F.isnan(F.col(name)))
    return _all(preds)


def all_positive(cols: Sequence[str] = ("trip_distance", "passenger_count", "trip_time_in_secs")) -> Column:
    """Every column in ``cols`` is greater than 0."""
    return _all(F.col(c) > 0 for c in cols)


def in_range(col: str = "rate_code", lo: int = RATE_CODE_RANGE[0], hi: int = RATE_CODE_RANGE[1]) -> Column:
    """``lo <= col <= hi``."""
    return F.col(col).between(lo, hi)


def in_box(
    points: Sequence[tuple[str, str]] = (
        ("pickup_longitude", "pickup_latitude"),
        ("dropoff_longitude", "dropoff_latitude"),
    ),
    box: dict | None = None,
) -> Column:
    """Every (longitude, latitude) pair lies in the box, bounds inclusive.

    NaN compares greater than every number, so a NaN coordinate fails.
    """
    b = box or CITY_BOX
    return _all(
        F.col(lon).between(b["lon_min"], b["lon_max"]) & F.col(lat).between(b["lat_min"], b["lat_max"])
        for lon, lat in points
    )
