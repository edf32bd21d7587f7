"""A stream of trip-file lines from a landing folder.

Meter files land as small CSV files under a root folder (for example
``incoming/2024-10-05/trips_0000123.csv``). Structured Streaming's file
source picks up new files in modification-time order; each file is read
whole (``wholetext``) and split into numbered lines, so every line keeps
its file name and 1-based line number. A file is complete when it lands;
its modification time is its arrival time (``received_at``).

The result has the shape of the ``trip_feed_lines`` table, so the feed
operators in :mod:`fareway.sources.feed` apply to it unchanged.
"""

from __future__ import annotations

from urllib.parse import urlparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_landed_lines(spark: SparkSession, root: str, files_per_trigger: int | None = None) -> DataFrame:
    """Streaming lines of the files under ``root``: file_name, line_no, received_at, line."""
    reader = (
        spark.readStream.format("text")
        .option("wholetext", True)
        .option("recursiveFileLookup", True)
        # Late files must never be skipped for being old.
        .option("maxFileAge", "36500d")
    )
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    raw = reader.load(root)
    root_path = urlparse(root).path.rstrip("/") if "://" in root else root.rstrip("/")
    name = F.regexp_replace(F.col("_metadata.file_path"), r"^.*?\Q" + root_path + r"\E/", "")
    body = F.regexp_replace(F.col("value"), r"\n\z", "")
    return raw.select(
        name.alias("file_name"),
        F.col("_metadata.file_modification_time").alias("received_at"),
        F.posexplode(F.split(body, "\n", -1)).alias("pos", "line"),
    ).select("file_name", (F.col("pos") + 1).cast("int").alias("line_no"), "received_at", "line")
