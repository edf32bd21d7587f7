"""Each driver's shifts, kept up to date as trip files arrive.

A shift is a run of trips without an idle gap of more than some hours. A late
trip can lengthen a shift, or join two, so shifts stay open until no trip
that still counts can touch them. Each micro-batch merges its trips with the
open shifts only, which cover the last days, however long the stream runs.

The table has a folder for each micro-batch, rewritten if the batch is
replayed. It holds the shifts that closed in it and all that were open after
it, so the newest folder's open shifts and everybody's closed ones are the
current result.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fareway.operators.cleaning import clean
from fareway.operators.sequence import with_previous_max, with_running_sum
from fareway.sources.feed import scan_feed
from fareway.streaming.jobs import start

IDLE_GAP = dt.timedelta(hours=4)
LATENESS = dt.timedelta(days=7)

SHIFTS = (
    "hack_license string, shift_start timestamp, shift_end timestamp, trips long, total_distance double, "
    "busy_secs long, batch long, final boolean"
)
PROGRESS = "latest_received timestamp, left_out long, batch long"


def join_shifts(parts: DataFrame, gap: dt.timedelta = IDLE_GAP, **hot) -> DataFrame:
    """Shifts from their parts: single trips, or shifts known so far.

    A part begins a new shift if it starts more than ``gap`` after the latest
    end of the driver's earlier parts; parts that start together are never
    separated. Returns the columns of ``parts``. Both scans split hot drivers.
    """
    sums = [F.sum(name).alias(name) for name in ("trips", "total_distance", "busy_secs")]
    together = parts.groupBy("hack_license", "shift_start").agg(F.max("shift_end").alias("shift_end"), *sums)
    busy = with_previous_max(together, "hack_license", ["shift_start"], "shift_end", "_until", **hot)
    begins = F.when(F.col("shift_start") <= F.col("_until") + F.lit(gap), 0).otherwise(1)
    numbered = with_running_sum(busy.withColumn("_begins", begins), "hack_license", ["shift_start"], "_begins", "_shift", **hot)
    return (
        numbered.groupBy("hack_license", "_shift")
        .agg(F.min("shift_start").alias("shift_start"), F.max("shift_end").alias("shift_end"), *sums)
        .drop("_shift")
    )


def start_driver_shifts(
    lines: DataFrame,
    target: str,
    checkpoint: str,
    gap: dt.timedelta = IDLE_GAP,
    lateness: dt.timedelta = LATENESS,
    hot: dict | None = None,
    **kw,
) -> StreamingQuery:
    """Keeps the shifts of cleaned trips in a table below ``target``.

    Trips picked up after their file arrived, or more than ``lateness``
    before, are left out and counted. Files must arrive in the order of their
    ``received_at``. A shift is final once the latest file is more than
    ``lateness`` past its end plus ``gap``.
    """
    root = target.rstrip("/")

    def process(batch: DataFrame, batch_id: int) -> None:
        received = Observation()
        lines = batch.observe(received, F.max("received_at").alias("latest"))  # files without clean trips count too
        trips = clean(scan_feed(lines, keep=("received_at",))).persist()  # counted, then merged
        try:
            merge(trips, received, batch_id)
        finally:
            trips.unpersist()

    def merge(trips: DataFrame, received: Observation, batch_id: int) -> None:
        spark = trips.sparkSession
        lag = F.col("received_at") - F.col("pickup_datetime")
        counts = (lag >= F.lit(dt.timedelta(0))) & (lag <= F.lit(lateness))
        before = spark.read.schema(PROGRESS).parquet(f"{root}/progress") if batch_id else None
        known = before.where(F.col("batch") < batch_id).agg(F.max("latest_received")).first()[0] if batch_id else None
        left_out = trips.where(~counts).count()
        latest = max(filter(None, [known, received.get["latest"]]), default=None)

        parts = trips.where(counts).select(
            "hack_license",
            F.col("pickup_datetime").alias("shift_start"),
            F.greatest("pickup_datetime", "dropoff_datetime").alias("shift_end"),
            F.lit(1).cast("long").alias("trips"),
            F.col("trip_distance").alias("total_distance"),
            F.col("trip_time_in_secs").cast("long").alias("busy_secs"),
        )
        if batch_id:
            parts = parts.unionByName(_written(spark, root).where((F.col("batch") == batch_id - 1) & ~F.col("final")).select(parts.columns))
        final = F.col("shift_end") + F.lit(gap) < F.lit(latest) - F.lit(lateness)
        (
            join_shifts(parts, gap, **(hot or {})).withColumn("final", final)
            .write.mode("overwrite").partitionBy("final").parquet(f"{root}/shifts/batch={batch_id}")
        )
        progress = spark.range(1).select(F.lit(latest).cast("timestamp").alias("latest_received"), F.lit(left_out).cast("long").alias("left_out"))
        progress.write.mode("overwrite").parquet(f"{root}/progress/batch={batch_id}")

    return start(lines, checkpoint, sink=process, **kw)


def _written(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.schema(SHIFTS).parquet(f"{root}/shifts")


def driver_shifts(spark: SparkSession, target: str) -> DataFrame:
    """The current shifts; ``final`` ones can't change any more."""
    root = target.rstrip("/")
    newest = spark.read.schema(PROGRESS).parquet(f"{root}/progress").agg(F.max("batch")).first()[0]
    current = _written(spark, root).where((F.col("batch") <= newest) & (F.col("final") | (F.col("batch") == newest)))
    return current.drop("batch")


def left_out_trips(spark: SparkSession, target: str) -> int:
    """Trips that arrived too late, or before their pickup, so far."""
    progress = spark.read.schema(PROGRESS).parquet(f"{target.rstrip('/')}/progress")
    return progress.agg(F.coalesce(F.sum("left_out"), F.lit(0))).first()[0]
