"""Rounding and small numeric helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

def round_half_up(c: Column, places: int = 2) -> Column:
    """Half-up rounding of a double's decimal text (``round(1.005, 2) = 1.01``).

    Spark's ``round`` on a double rounds its shortest decimal representation,
    which is what a reader of the printed value expects. NaN stays NaN.
    """
    return F.round(c, places)


def mean_of_pair(current: Column, previous: Column, places: int = 2) -> Column:
    """Mean of the non-null values among two doubles, rounded half up.

    The mean is a double, and its shortest decimal text is rounded: 1.00 and 1.01 give
    1.01, 2.82 and 1.87 give 2.34 (their mean is 2.3449999999999998). NaN stays NaN; both
    null gives null.
    """
    return round_half_up(F.coalesce((current + previous) / 2, current, previous), places)
