"""Typed CSV reading and CSV folder output.

Reading always uses the explicit trip schema, never inference: columns bind
by position and the header's names are ignored. With the default permissive
mode a cell that does not parse becomes null, missing trailing cells are
null and extra cells are dropped; ``mode`` exposes Spark's other parse modes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fareway.operators.relational import bounded_broadcast
from fareway.schema import TRIP_COLUMNS, TRIP_SCHEMA
from fareway.session import stored
from fareway.sources.feed import evaluated_once, fields, is_data_line, line_text, typed_trip_columns


def read_csv(
    spark: SparkSession,
    path: str,
    schema: T.StructType = TRIP_SCHEMA,
    mode: str = "PERMISSIVE",
    **options: str,
) -> DataFrame:
    """A CSV file or folder with a header row, typed by ``schema``.

    A large file is read by many tasks. Pass ``multiLine="true"`` only where
    quoted strings can hold line breaks: each file is then read by one task.
    """
    reader = spark.read.schema(schema).option("header", True).option("mode", mode)
    for k, v in options.items():
        reader = reader.option(k, v)
    return reader.csv(path)


def write_csv(df: DataFrame, path: str, **options: str) -> None:
    """Writes ``df`` as a CSV folder with a header row, replacing earlier output.

    Spark's writer drops leading and trailing blanks of strings, writes an
    empty string as ``""`` and a null as nothing, and keeps timestamps with
    their zone offset, so they read back as the same instants.
    """
    writer = df.write.mode("overwrite").option("header", True)
    for k, v in options.items():
        writer = writer.option(k, v)
    writer.csv(path)


def read_trips(spark: SparkSession, path: str) -> DataFrame:
    """Trips from a CSV file, or from all files below a folder, by the line and cell rules of the feed.

    The first line of every file is a header and is skipped whatever it says,
    also when it is blank. Fields are split at every comma; a field wrapped in
    double quotes loses them. A cell that is empty or does not fit its
    column's type is null.

    The files are parsed once, into a table below the shared folder that all
    later reads use. A large file is parsed by many tasks.
    """
    lines = (
        spark.read.option("lineSep", "\n").option("recursiveFileLookup", True).text(path)
        .withColumns({
            "_line": F.monotonically_increasing_id(),
            # Only the part of a file that holds its first line names the file.
            "_begins": F.when(F.col("_metadata.file_block_start") == 0, F.col("_metadata.file_path")),
            "_text": line_text(F.col("value")),
        })
    )
    kept = [F.col("_line"), F.col("_begins"), is_data_line(F.lit(2), F.col("_text")).alias("_has_data")]
    parsed = evaluated_once(lines.withColumn("_fields", fields(F.col("_text"))), kept + typed_trip_columns(F.col("_fields")))
    rows = stored(parsed, "csv-trips")
    headers = rows.where(F.col("_begins").isNotNull()).groupBy("_begins").agg(F.min("_line").alias("_line")).select("_line")
    return rows.where("_has_data").join(bounded_broadcast(headers), "_line", "left_anti").select(*TRIP_COLUMNS)


# Written for null cells so that they stay apart from empty strings on reading. No string
# is written like it: those that begin with a backslash get another one in front.
NULL_MARKER = "\\N"


def _strings(df: DataFrame, pattern: str, replacement: str) -> DataFrame:
    """``df`` with the beginning of every string value replaced."""
    return df.select(
        *[
            F.regexp_replace(f.name, pattern, replacement).alias(f.name) if isinstance(f.dataType, T.StringType) else F.col(f.name)
            for f in df.schema.fields
        ]
    )


def export_and_reload(df: DataFrame, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Writes ``df`` to ``path`` as CSV and returns the rows read back with ``schema``.

    Nulls are written as ``\\N`` and empty strings as ``""``; a string that
    begins with a backslash gets another one in front. All read back as they
    were.
    """
    write_csv(_strings(df, r"^(\s*)\\", r"$1\\\\"), path, nullValue=NULL_MARKER, escape='"')
    back = read_csv(df.sparkSession, path, schema or df.schema, nullValue=NULL_MARKER, escape='"', multiLine="true")
    return _strings(back, r"^\\\\", r"\\")
