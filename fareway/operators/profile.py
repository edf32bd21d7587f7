"""Table profiles: schema with counts, numeric summaries, null counts.

Each profile is a single aggregate pass over the table, reshaped into one
row per column with ``inline``; the schema itself comes from the DataFrame's
metadata and costs no scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

NUMERIC_TYPES = (T.IntegerType, T.DoubleType)


def table_profile(df: DataFrame) -> DataFrame:
    """One row per column: position, name, simple type, nullability, table counts."""
    fields = df.schema.fields
    rows = [
        F.struct(
            F.lit(i).alias("position"),
            F.lit(f.name).alias("column_name"),
            F.lit(f.dataType.simpleString()).alias("data_type"),
            F.lit(f.nullable).alias("nullable"),
            F.col("row_count"),
            F.lit(len(fields)).alias("column_count"),
        )
        for i, f in enumerate(fields, start=1)
    ]
    return df.agg(F.count(F.lit(1)).alias("row_count")).select(F.inline(F.array(*rows)))


def numeric_columns(df: DataFrame, types: tuple = NUMERIC_TYPES) -> list[str]:
    """Columns whose type is exactly one of ``types`` (int and double by default)."""
    return [f.name for f in df.schema.fields if type(f.dataType) in types]


def numeric_projection(df: DataFrame, types: tuple = NUMERIC_TYPES) -> DataFrame:
    """Only the columns typed exactly int or double, in schema order."""
    return df.select(*numeric_columns(df, types))


def numeric_summary(df: DataFrame, types: tuple = NUMERIC_TYPES) -> DataFrame:
    """Non-null count, mean, sample stddev, min and max per numeric column.

    Typed numbers, one row per column; ``stddev`` is null below two values.
    NaN counts as a value greater than every number. With no numeric column
    the result is empty.
    """
    cols = numeric_columns(df, types)
    schema = "column_name string, n bigint, mean double, stddev double, min double, max double"
    if not cols:
        return df.sparkSession.createDataFrame([], schema)
    aggs = []
    for i, c in enumerate(cols):
        x = F.col(c).cast("double")
        aggs += [
            F.count(x).alias(f"n{i}"),
            F.avg(x).alias(f"mean{i}"),
            F.stddev_samp(x).alias(f"sd{i}"),
            F.min(x).alias(f"min{i}"),
            F.max(x).alias(f"max{i}"),
        ]
    rows = [
        F.struct(
            F.lit(c).alias("column_name"),
            F.col(f"n{i}").alias("n"),
            F.col(f"mean{i}").alias("mean"),
            F.col(f"sd{i}").alias("stddev"),
            F.col(f"min{i}").alias("min"),
            F.col(f"max{i}").alias("max"),
        )
        for i, c in enumerate(cols)
    ]
    return df.agg(*aggs).select(F.inline(F.array(*rows)))


def column_null_counts(df: DataFrame) -> DataFrame:
    """Per column: nulls, NaNs (double columns) and empty strings (string columns)."""
    aggs = []
    rows = []
    for i, f in enumerate(df.schema.fields):
        c = F.col(f.name)
        aggs.append(F.count_if(c.isNull()).alias(f"nul{i}"))
        if isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            aggs.append(F.count_if(F.isnan(c)).alias(f"nan{i}"))
            nans = F.col(f"nan{i}")
        else:
            nans = F.lit(0).cast("long")
        if isinstance(f.dataType, T.StringType):
            aggs.append(F.count_if(c == F.lit("")).alias(f"emp{i}"))
            empties = F.col(f"emp{i}")
        else:
            empties = F.lit(0).cast("long")
        rows.append(
            F.struct(
                F.lit(f.name).alias("column_name"),
                F.col(f"nul{i}").alias("nulls"),
                nans.alias("nans"),
                empties.alias("empty_strings"),
            )
        )
    return df.agg(*aggs).select(F.inline(F.array(*rows)))


# Expected-result SQL (DuckDB) for the trips table's profiles.

_NUMERIC_TRIP_COLUMNS = [
    "rate_code", "passenger_count", "trip_time_in_secs", "trip_distance",
    "pickup_longitude", "pickup_latitude", "dropoff_longitude", "dropoff_latitude",
]
_DOUBLE_TRIP_COLUMNS = _NUMERIC_TRIP_COLUMNS[3:]
_STRING_TRIP_COLUMNS = ["medallion", "hack_license", "vendor_id", "store_and_fwd_flag"]

NUMERIC_PROJECTION_SQL = f"SELECT {', '.join(_NUMERIC_TRIP_COLUMNS)} FROM trips"

NUMERIC_SUMMARY_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count({c}) AS n, avg({c}::DOUBLE) AS mean, "
    f"stddev_samp({c}::DOUBLE) AS stddev, min({c})::DOUBLE AS min, max({c})::DOUBLE AS max FROM trips"
    for c in _NUMERIC_TRIP_COLUMNS
)

COLUMN_NULL_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count_if({c} IS NULL) AS nulls, "
    + (f"count_if(isnan({c}))" if c in _DOUBLE_TRIP_COLUMNS else "0")
    + " AS nans, "
    + (f"count_if({c} = '')" if c in _STRING_TRIP_COLUMNS else "0")
    + " AS empty_strings FROM trips"
    for c in [
        "medallion", "hack_license", "vendor_id", "rate_code", "store_and_fwd_flag",
        "pickup_datetime", "dropoff_datetime", "passenger_count", "trip_time_in_secs",
        "trip_distance", "pickup_longitude", "pickup_latitude", "dropoff_longitude", "dropoff_latitude",
    ]
)
