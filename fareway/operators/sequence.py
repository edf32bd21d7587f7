"""Per-key ordered scans (previous value, running sum and maximum), safe against hot keys.

A plain ``lag`` or running ``sum`` over ``Window.partitionBy(key)`` sends
every row of a key to one task. Meter feeds have a shared default licence
that carries a large share of all trips, so that task would hold a large
share of the table.

These operators first find the hot keys: those with at least
``hot_min_rows`` rows, a bound that does not grow with the table. The rows of
hot keys are range-partitioned by key and order into segments of about half
that size; equal rows, and rows without a pickup time, are split like any
others. Rows of other keys keep one segment per key. The window then runs per
(key, segment), which bounds every task.

What a segment needs from the segments before it (the last value, or the
total so far) comes from a partial aggregate per hot segment and a window
over that small table. It enters the segment's window as one *carrier* row
ordered ahead of the segment's real rows, so no join against the big side
is needed and the carrier is dropped afterwards.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fareway.operators.relational import bounded_broadcast
from fareway.session import stored

HOT_MIN_ROWS = 100_000


def segments(
    df: DataFrame, key: str, order: Sequence[str], hot_min_rows: int = HOT_MIN_ROWS, split_ties: bool = True
) -> tuple[DataFrame, Column | None]:
    """``df`` with ``_segment`` and ``_carrier`` columns, and the test for rows of hot keys (None: there are none).

    Segments of a key ascend with its order. Without ``split_ties``, rows of a
    key that are equal in ``order`` share a segment.
    """
    hot = df.groupBy(key).count().where(F.col("count") >= hot_min_rows)
    hot_rows = hot.agg(F.sum("count")).first()[0]
    if not hot_rows:
        return df.withColumns({"_segment": F.lit(0), "_carrier": F.lit(0)}), None
    keys = bounded_broadcast(hot.select(F.col(key).alias("_hot")))
    is_hot = F.col(key).eqNullSafe(F.col("_hot"))
    ranges = [F.col(c).asc_nulls_first() for c in (key, *order)] + [F.col("_row")] * split_ties
    split = (
        df.join(keys, is_hot, "left_semi")
        .withColumn("_row", F.monotonically_increasing_id())
        .repartitionByRange(math.ceil(2 * hot_rows / hot_min_rows), *ranges)
        .withColumn("_segment", F.spark_partition_id() + 1)
        .drop("_row")
    )
    rest = df.join(keys, is_hot, "left_anti").withColumn("_segment", F.lit(0))
    return stored(split, "segments").unionByName(rest).withColumn("_carrier", F.lit(0)), F.col("_segment") > 0


def _segment_window(key: str, order: Sequence[str]):
    return Window.partitionBy(key, "_segment").orderBy(
        F.col("_carrier").desc(), *[F.col(c).asc_nulls_first() for c in order]
    )


def with_previous_value(
    df: DataFrame,
    key: str,
    order: Sequence[str],
    value: str,
    out: str = "previous_value",
    *,
    hot_min_rows: int = HOT_MIN_ROWS,
) -> DataFrame:
    """Adds ``out``: ``value`` of the previous row of the same ``key``.

    Rows of a key are ordered by ``order`` ascending, nulls first. Rows equal
    in every order column are interchangeable, so the result does not depend
    on layout. The first row of a key gets null. Null keys form one key.
    """
    base, is_hot = segments(df, key, order, hot_min_rows)
    rows = base
    if is_hot is not None:
        order_key = F.struct(*[F.col(c) for c in order])
        seg_last = base.where(is_hot).groupBy(key, "_segment").agg(F.max_by(F.col(value), order_key).alias("_last"))
        by_segment = Window.partitionBy(key).orderBy("_segment")
        carriers = (
            seg_last.select(
                key,
                "_segment",
                F.lag("_last").over(by_segment).alias(value),
                F.lag("_segment").over(by_segment).isNotNull().alias("_has_prev"),
            )
            .where("_has_prev")
            .drop("_has_prev")
            .withColumn("_carrier", F.lit(1))
        )
        rows = base.unionByName(carriers, allowMissingColumns=True)
    return (
        rows.withColumn(out, F.lag(value).over(_segment_window(key, order)))
        .where(F.col("_carrier") == 0)
        .drop("_segment", "_carrier")
    )


def with_running_sum(
    df: DataFrame,
    key: str,
    order: Sequence[str],
    value: str,
    out: str = "running_sum",
    *,
    hot_min_rows: int = HOT_MIN_ROWS,
) -> DataFrame:
    """Adds ``out``: the sum of ``value`` over the key's rows up to and including this one.

    Same ordering, null-key and hot-key handling as :func:`with_previous_value`;
    null values count as zero.
    """
    base, is_hot = segments(df, key, order, hot_min_rows)
    rows = base
    if is_hot is not None:
        seg_sum = base.where(is_hot).groupBy(key, "_segment").agg(F.sum(F.col(value)).alias("_total"))
        before = Window.partitionBy(key).orderBy("_segment").rowsBetween(Window.unboundedPreceding, -1)
        carriers = (
            seg_sum.select(
                key,
                "_segment",
                F.sum("_total").over(before).alias(value),
            )
            .where(F.col(value).isNotNull())
            .withColumn("_carrier", F.lit(1))
        )
        rows = base.unionByName(carriers, allowMissingColumns=True)
    w = _segment_window(key, order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        rows.withColumn(out, F.coalesce(F.sum(F.col(value)).over(w), F.lit(0)))
        .where(F.col("_carrier") == 0)
        .drop("_segment", "_carrier")
    )


def with_previous_max(
    df: DataFrame,
    key: str,
    order: Sequence[str],
    value: str,
    out: str = "previous_max",
    *,
    hot_min_rows: int = HOT_MIN_ROWS,
) -> DataFrame:
    """Adds ``out``: the largest ``value`` among the key's earlier rows (null for the first).

    Same ordering, null-key and hot-key handling as :func:`with_previous_value`;
    null values are ignored.
    """
    base, is_hot = segments(df, key, order, hot_min_rows)
    rows = base
    if is_hot is not None:
        seg_max = base.where(is_hot).groupBy(key, "_segment").agg(F.max(F.col(value)).alias("_max"))
        before = Window.partitionBy(key).orderBy("_segment").rowsBetween(Window.unboundedPreceding, -1)
        carriers = (
            seg_max.select(key, "_segment", F.max("_max").over(before).alias(value))
            .where(F.col(value).isNotNull())
            .withColumn("_carrier", F.lit(1))
        )
        rows = base.unionByName(carriers, allowMissingColumns=True)
    w = _segment_window(key, order).rowsBetween(Window.unboundedPreceding, -1)
    return (
        rows.withColumn(out, F.max(F.col(value)).over(w))
        .where(F.col("_carrier") == 0)
        .drop("_segment", "_carrier")
    )


def with_max_of_others(
    df: DataFrame,
    key: str,
    at: str,
    group: str,
    value: str,
    out: str = "max_of_others",
    *,
    hot_min_rows: int = HOT_MIN_ROWS,
) -> DataFrame:
    """Adds ``out``: the largest ``value`` of another ``group`` among the key's rows up to this one's ``at``.

    Rows with the same ``at`` count, whatever their order. No pair of rows is
    compared: the scan carries the largest value so far with its group, and
    the largest value of all other groups. ``group`` and ``value`` must not be
    null. Rows of one key and ``at`` stay in one task, so aggregate them first
    where they may be very many. Hot keys are handled as in
    :func:`with_previous_value`.
    """
    top = F.struct(F.col(value).alias("value"), F.col(group).alias("group"))
    base, is_hot = segments(df, key, [at], hot_min_rows, split_ties=False)
    # _top is the row's own value; _rest, of a carrier row, the largest one of other groups.
    rows = base.withColumns({"_top": top, "_rest": F.lit(None).cast(df.schema[value].dataType)})
    if is_hot is not None:
        groups = base.where(is_hot).groupBy(key, "_segment", group).agg(F.max(value).alias(value)).withColumn("_top", top)
        ranked = F.row_number().over(Window.partitionBy(key, "_segment").orderBy(F.desc("_top")))
        ends = (
            groups.withColumn("_rank", ranked).where(F.col("_rank") <= 2)
            .groupBy(key, "_segment")
            .agg(F.max("_top").alias("_top"), F.max(F.when(F.col("_rank") == 2, F.col(value))).alias("_rest"))
        )
        before = Window.partitionBy(key).orderBy("_segment").rowsBetween(Window.unboundedPreceding, -1)
        carriers = (
            _with_rest(ends, before)
            .select(key, "_segment", F.max("_top").over(before).alias("_top"), F.max("_rest").over(before).alias("_rest"))
            .where(F.col("_top").isNotNull())
            .withColumn("_carrier", F.lit(1))
        )
        rows = rows.unionByName(carriers, allowMissingColumns=True)
    earlier = _segment_window(key, [at, "_top"]).rowsBetween(Window.unboundedPreceding, -1)
    so_far = _segment_window(key, [at]).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        _with_rest(rows, earlier)
        .withColumns({"_top": F.max("_top").over(so_far), "_rest": F.max("_rest").over(so_far)})
        .where(F.col("_carrier") == 0)
        .withColumn(out, F.when(F.col("_top.group") == F.col(group), F.col("_rest")).otherwise(F.col("_top.value")))
        .drop("_segment", "_carrier", "_top", "_rest")
    )


def _with_rest(rows: DataFrame, earlier) -> DataFrame:
    """``rows`` with the smaller of ``_top`` and the largest one before it, if of another group, merged into ``_rest``.

    The running maximum of ``_rest`` is then the largest value of all groups
    but the leading one: each value either met a larger leader or lost the lead.
    """
    beaten = F.when(F.col("_top.group") != F.col("_lead.group"), F.least("_top.value", "_lead.value"))
    return rows.withColumn("_lead", F.max("_top").over(earlier)).withColumn("_rest", F.greatest("_rest", beaten)).drop("_lead")
