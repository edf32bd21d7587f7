"""The daily load: arriving trip files become a clean trips table and an up-to-date daily report.

Below one folder it keeps ``trips`` (each record once), ``quarantine`` (bad
lines with their reason) and ``report`` (a change log with a row per pickup
date that a micro-batch changed). Every table has a folder for each
micro-batch, which a replay rewrites, so stops and reloads change nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from fareway.schema import DOUBLE_COLUMNS, TRIP_COLUMNS, TRIP_SCHEMA
from fareway.sources.feed import checked_lines
from fareway.streaming.jobs import MERGED_IN, changelog_sink, latest_rows, normalised_zero, start, unseen_records

TRIPS = T.StructType([*TRIP_SCHEMA, T.StructField("received_at", T.TimestampType()), *MERGED_IN])


def start_daily_load(lines: DataFrame, target: str, checkpoint: str, compact_every: int = 100, **kw) -> StreamingQuery:
    """Loads arriving lines into the tables below ``target``.

    A record equal to one already loaded in all 14 trip columns is not loaded
    again and changes no report row. A micro-batch reads only the earlier
    trips of the pickup dates that it brings records for.
    """
    root = target.rstrip("/")
    log_report = changelog_sink(f"{root}/report", ["pickup_date"], compact_every)

    def process(batch: DataFrame, batch_id: int) -> None:
        checked = checked_lines(batch, keep=("file_name", "line_no", "received_at")).persist()  # read by two writes
        try:
            load(checked, batch_id)
        finally:
            checked.unpersist()

    def load(checked: DataFrame, batch_id: int) -> None:
        spark = checked.sparkSession
        bad = checked.where(F.col("reason").isNotNull()).select("file_name", "line_no", "reason", "line")
        bad.hint("rebalance").write.mode("overwrite").parquet(f"{root}/quarantine/batch={batch_id}")

        values = [normalised_zero(c) if c in DOUBLE_COLUMNS else F.col(c) for c in TRIP_COLUMNS]
        records = checked.where(F.col("reason").isNull()).select("received_at", *values)
        # A record sent twice in one micro-batch came with the earlier file.
        records = records.groupBy(*TRIP_COLUMNS).agg(F.min("received_at").alias("received_at"))
        new = unseen_records(records, f"{root}/trips", batch_id).hint("rebalance", "pday")  # few files for each date
        new.write.mode("overwrite").partitionBy("pday").parquet(f"{root}/trips/batch={batch_id}")

        loaded = spark.read.schema(TRIPS).parquet(f"{root}/trips").where(F.col("batch") <= batch_id)
        changed = [r.pday for r in loaded.where((F.col("batch") == batch_id) & F.col("pday").isNotNull()).select("pday").distinct().collect()]
        report = loaded.where(F.col("pday").isin(changed)).groupBy(F.col("pday").alias("pickup_date")).agg(
            F.count(F.lit(1)).alias("trips"),
            F.countDistinct("hack_license").alias("drivers"),
            F.sum("trip_distance").alias("total_distance"),
            F.avg("trip_time_in_secs").alias("avg_duration_secs"),
            F.max("received_at").alias("last_changed"),
        )
        log_report(report, batch_id)

    return start(lines, checkpoint, sink=process, **kw)


def daily_report(spark: SparkSession, target: str) -> DataFrame:
    """The current report: a row per pickup date of the loaded trips."""
    return latest_rows(spark, f"{target.rstrip('/')}/report", ["pickup_date"])


def quarantined_lines(spark: SparkSession, target: str) -> DataFrame:
    """Lines that did not fit the trip schema, each with a reason."""
    return spark.read.parquet(f"{target.rstrip('/')}/quarantine").drop("batch")
