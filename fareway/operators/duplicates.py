"""Whole-record duplicates.

Grouping by every column treats null as equal to null and NaN as equal to
NaN (Spark normalises floating-point grouping keys), and compares strings
exactly. The grouping runs a partial aggregate before the shuffle, so a
record repeated many times travels as one partial row per task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def duplicate_rows(df: DataFrame, name: str = "copies") -> DataFrame:
    """One row per record that occurs two or more times, with its copy count."""
    return df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias(name)).where(F.col(name) >= 2)


def counts_with_distinct(df: DataFrame, named: Sequence[tuple[str, Column]] = ()) -> DataFrame:
    """One row: ``rows``, ``distinct_rows`` and a count of rows per named predicate.

    Records are grouped once by all columns; since every predicate is a
    function of the record, per-group counts sum to the exact totals. One
    shuffle serves all counts.
    """
    per_record = df.groupBy(*df.columns).agg(
        F.count(F.lit(1)).alias("_n"),
        *[F.count_if(F.coalesce(pred, F.lit(False))).alias(f"_{name}") for name, pred in named],
    )
    return per_record.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
        *[F.coalesce(F.sum(f"_{name}"), F.lit(0)).cast("long").alias(name) for name, _ in named],
    )


# Expected-result SQL (DuckDB) for the trips table.

DUPLICATE_TRIP_ROWS_SQL = """
SELECT *, count(*) AS copies FROM trips GROUP BY ALL HAVING count(*) >= 2
"""
