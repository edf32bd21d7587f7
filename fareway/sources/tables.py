"""Readers for the Parquet tables the analyses run on.

Every reader takes the folder that holds the tables; nothing here knows
where data lives. Reads are lazy, so Catalyst prunes columns and pushes
filters into the Parquet scan of whatever query uses them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """The table ``name`` stored as ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trip records, one row per meter record, 14 columns."""
    return read_table(spark, tables_dir, "trips")


def rate_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tariff dimension: ``rate_code``, ``rate_name``."""
    return read_table(spark, tables_dir, "rate_codes")


def excluded_drivers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hand-kept list of driver licences some reports leave out."""
    return read_table(spark, tables_dir, "excluded_drivers")


def trip_feed_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw lines of the trip CSV files as they arrived."""
    return read_table(spark, tables_dir, "trip_feed_lines")
