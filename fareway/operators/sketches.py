"""Approximate aggregates with stated error bounds.

* Distinct counts use HyperLogLog sketches (``hll_sketch_agg``). Sketches are
  mergeable, so daily sketches can be stored and unioned later, and small
  sets are counted exactly (the sketch keeps exact coupons until it fills).
* Quantiles use Spark's Greenwald-Khanna ``percentile_approx``: each answer
  is a value of the group whose rank is within ``1 / accuracy`` of the
  target.
* Heavy hitters are counted exactly: tasks count their own keys first, so a
  frequent key shuffles one row per task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def _coupon(col: str) -> Column:
    """The value as a sketch takes it: it skips nulls and empty strings, and the prefix lets it count the latter."""
    return F.concat(F.lit("="), F.col(col).cast("string"))


def approx_distinct_by(df: DataFrame, keys: Sequence[str], col: str, out: str, lg_k: int = 14) -> DataFrame:
    """Estimated distinct non-null ``col`` values per key tuple.

    ``lg_k = 14`` gives a relative standard error near 0.8%. A key tuple with
    only nulls gets 0.
    """
    return df.groupBy(*keys).agg(F.hll_sketch_estimate(F.hll_sketch_agg(_coupon(col), lg_k)).cast("double").alias(out))


def approx_quantiles_by(
    df: DataFrame,
    keys: Sequence[str],
    col: str,
    quantiles: dict[str, float],
    accuracy: int = 10_000,
    count_name: str | None = "trips",
) -> DataFrame:
    """Approximate quantiles of ``col`` per key tuple, plus the exact row count."""
    qs = list(quantiles.values())
    agg = df.groupBy(*keys).agg(
        *([F.count(F.lit(1)).alias(count_name)] if count_name else []),
        F.percentile_approx(F.col(col), qs, accuracy).alias("_q"),
    )
    return agg.select(
        *keys,
        *([count_name] if count_name else []),
        *[F.col("_q")[i].alias(name) for i, name in enumerate(quantiles)],
    )


def heavy_hitters(df: DataFrame, keys: Sequence[str], phi: float, out: str = "approx_count") -> DataFrame:
    """Key tuples holding at least a share ``phi`` of all rows, with their counts.

    Null and NaN are key values of their own.
    """
    counted = df.groupBy(*keys).agg(F.count(F.lit(1)).cast("double").alias(out))
    return counted.where(F.col(out) >= F.lit(phi * df.count()))


def add_daily_sketches(df: DataFrame, day: str, col: str, path: str, lg_k: int = 14) -> None:
    """Adds a sketch of the distinct ``col`` values of each ``day`` in ``df`` to the table at ``path``.

    Only ``df`` is read: pass the rows of the new days. Rows that come later
    for a day already there, or come twice, may be added too, as sketches of
    one day merge and repeated values change nothing.
    """
    used = df.where(F.col(day).isNotNull() & F.col(col).isNotNull())
    daily = used.groupBy(F.col(day).alias("day")).agg(F.hll_sketch_agg(_coupon(col), lg_k).alias("sketch"))
    daily.write.mode("append").parquet(path)


def approx_distinct_in_ranges(spark: SparkSession, path: str) -> DataFrame:
    """Estimated distinct values between each two days of a table of daily sketches, both included.

    Returns first_day, last_day and approx_distinct. Each first day merges the
    sketches of the days after it one by one, so d days cost d * d / 2 merges
    and no row of the data.
    """
    days = spark.read.schema("day date, sketch binary").parquet(path).groupBy("day").agg(F.hll_union_agg("sketch").alias("sketch"))
    pairs = days.select(F.col("day").alias("first_day")).join(days, F.col("first_day") <= F.col("day"))
    so_far = Window.partitionBy("first_day").orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    merged = F.hll_union_agg("sketch").over(so_far)
    return pairs.select("first_day", F.col("day").alias("last_day"), F.hll_sketch_estimate(merged).alias("approx_distinct"))
