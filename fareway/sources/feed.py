"""Reading the raw trip feed: one row per text line of the arriving CSV files.

The input is a DataFrame of lines with at least ``file_name``, ``line_no``
and ``line`` (and ``line_id``/``received_at`` where an operator reports
them), batch or streaming. All operators here are narrow per-line
expressions, so they run unchanged on a stream, except the grouping ones.

Line rules: line 1 of a file is a header and is skipped whatever it says; a
final carriage return is not part of the line; blank lines are skipped.
Fields are split at commas, and a field wrapped in double quotes loses the
quotes; an empty field is null. Field *i* binds to column *i* of the trip
schema: missing trailing fields are null and extra fields are dropped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fareway.functions.cells import parse_cell
from fareway.schema import TRIP_COLUMNS, TRIP_SCHEMA

FIELD_COUNT = len(TRIP_COLUMNS)


def line_text(line: Column) -> Column:
    """The line without its final carriage return."""
    return F.when(line.endswith("\r"), F.substring(line, F.lit(1), F.length(line) - 1)).otherwise(line)


def is_data_line(line_no: Column, text: Column) -> Column:
    """Not a header (line 1) and not blank."""
    return (line_no > 1) & ~text.rlike(r"^\s*$")


# A field that starts and ends with a double quote, between commas or line ends.
_QUOTED_FIELD = r'(?<=^|,)"([^,]*)"(?=,|\z)'


def fields(text: Column) -> Column:
    """The line's fields, split at commas, with wrapping double quotes removed.

    One regular-expression pass strips the quotes of the whole line, and only
    lines that contain a quote pay for it; the split and every field access
    stay inside generated code.
    """
    unquoted = F.when(F.instr(text, '"') > 0, F.regexp_replace(text, _QUOTED_FIELD, "$1")).otherwise(text)
    return F.split(unquoted, ",", -1)


def _cell(arr: Column, i: int) -> Column:
    c = F.get(arr, i)
    return F.when(c != "", c)


def data_lines(lines: DataFrame) -> DataFrame:
    """Data lines with ``_text`` (CR removed) and ``_fields`` added."""
    text = line_text(F.col("line"))
    return (
        lines.withColumn("_text", text)
        .where(is_data_line(F.col("line_no"), F.col("_text")))
        .withColumn("_fields", fields(F.col("_text")))
    )


def typed_trip_columns(arr: Column) -> list[Column]:
    """The 14 trip columns parsed from a field array, bound by position."""
    return [
        parse_cell(_cell(arr, i), f.dataType).alias(f.name) for i, f in enumerate(TRIP_SCHEMA.fields)
    ]


# Java compiles only short methods, and the parsers of more columns than this make a long one.
COLUMNS_AT_ONCE = 3


def evaluated_once(df: DataFrame, cols: list[Column]) -> DataFrame:
    """``cols`` computed once per row, behind generators of a few columns each.

    Filters on the results cannot be pushed below a generator, so Catalyst
    does not rewrite a later filter on a parsed value into the whole parse
    chain (repeated once per use); each line is parsed exactly once.
    """
    names = df.select(*cols).columns
    computed = [f"_computed_{i}" for i in range(len(cols))]
    for at in range(0, len(cols), COLUMNS_AT_ONCE):
        some = [c.alias(name) for c, name in zip(cols[at : at + COLUMNS_AT_ONCE], computed[at:])]
        df = df.select("*", F.inline(F.array(F.struct(*some))))
    return df.select(*[F.col(c).alias(name) for c, name in zip(computed, names)])


def scan_feed(lines: DataFrame, keep: tuple[str, ...] = ("file_name", "line_no")) -> DataFrame:
    """Typed trip rows from raw lines: ``keep`` columns, then the 14 trip columns."""
    parsed = data_lines(lines)
    return evaluated_once(parsed, [F.col(k) for k in keep] + typed_trip_columns(F.col("_fields")))


def bad_cell(arr: Column) -> Column:
    """True when some non-empty field does not parse as its column's type."""
    bad = F.lit(False)
    for i, f in enumerate(TRIP_SCHEMA.fields):
        cell = _cell(arr, i)
        bad = bad | (cell.isNotNull() & parse_cell(cell, f.dataType).isNull())
    return bad


def _reason() -> Column:
    return (
        F.when(F.size("_fields") != FIELD_COUNT, F.lit("field_count"))
        .when(bad_cell(F.col("_fields")), F.lit("bad_cell"))
    )


def quarantine(lines: DataFrame) -> DataFrame:
    """Data lines that do not fit the trip schema, each with a reason.

    ``field_count`` when the line has other than 14 fields, else ``bad_cell``
    when a non-empty field does not parse as its type. Odd but parseable
    values (zero distance, unknown codes, NaN) are not reasons.
    """
    checked = evaluated_once(
        data_lines(lines),
        [F.col("line_id"), F.col("file_name"), F.col("line_no"), _reason().alias("reason"), F.col("_text").alias("line")],
    )
    return checked.where(F.col("reason").isNotNull())


def resent_lines(lines: DataFrame) -> DataFrame:
    """Data-line texts that occur two or more times, with copy and file counts."""
    parsed = data_lines(lines)
    return (
        parsed.groupBy(F.col("_text").alias("line"))
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.countDistinct("file_name").alias("files"),
            F.min("line_id").alias("first_line_id"),
            F.max("line_id").alias("last_line_id"),
        )
        .where(F.col("copies") >= 2)
    )


def late_lines(lines: DataFrame, hours: float = 24.0) -> DataFrame:
    """Data lines received more than ``hours`` after their parsed pickup time."""
    parsed = data_lines(lines)
    pickup = parse_cell(_cell(F.col("_fields"), TRIP_COLUMNS.index("pickup_datetime")), TRIP_SCHEMA["pickup_datetime"].dataType)
    lag_micros = F.unix_micros(F.col("received_at")) - F.unix_micros(F.col("pickup_datetime"))
    return (
        evaluated_once(parsed, [F.col("line_id"), F.col("file_name"), F.col("received_at"), pickup.alias("pickup_datetime")])
        .where(F.col("pickup_datetime").isNotNull() & (lag_micros > int(hours * 3_600_000_000)))
        .withColumn("hours_late", lag_micros / 3_600_000_000.0)
    )


def checked_lines(lines: DataFrame, keep: tuple[str, ...] = ("line_id", "file_name", "line_no")) -> DataFrame:
    """Every data line parsed and judged once: ``keep`` columns, reason (null: fits), line and the typed trip."""
    return evaluated_once(
        data_lines(lines),
        [*map(F.col, keep), _reason().alias("reason"), F.col("_text").alias("line")] + typed_trip_columns(F.col("_fields")),
    )


def load_feed(lines: DataFrame, out_dir: str) -> dict[str, DataFrame | int]:
    """Writes well-formed lines as typed trips and the rest to a quarantine, in one pass.

    Each line is parsed and checked once; a single Parquet write partitioned
    by status puts loaded lines under ``<out_dir>/status=loaded`` and
    quarantined lines (with reason and text) under
    ``<out_dir>/status=quarantined``, replacing earlier output. Returns the
    written rows and the numbers of loaded and quarantined lines.
    """
    good = F.col("reason").isNull()
    staged = checked_lines(lines).select(
        "line_id",
        "file_name",
        "line_no",
        *[F.when(good, F.col(c)).alias(c) for c in TRIP_COLUMNS],
        "reason",
        F.when(~good, F.col("line")).alias("line"),
        F.when(good, F.lit("loaded")).otherwise(F.lit("quarantined")).alias("status"),
    )
    staged.write.mode("overwrite").partitionBy("status").parquet(out_dir)
    # Read with a schema: a feed without bad lines, or with nothing else, has just one of the folders.
    written = lines.sparkSession.read.schema(staged.schema).parquet(out_dir)
    counts = {r["status"]: r["count"] for r in written.groupBy("status").count().collect()}
    return {"rows": written, "loaded": counts.get("loaded", 0), "quarantined": counts.get("quarantined", 0)}


def loaded_trips(load: dict) -> DataFrame:
    """The typed trips written by :func:`load_feed`."""
    return load["rows"].where("status = 'loaded'").select("line_id", "file_name", "line_no", *TRIP_COLUMNS)


def quarantined_lines(load: dict) -> DataFrame:
    """The quarantined lines written by :func:`load_feed`."""
    return load["rows"].where("status = 'quarantined'").select("line_id", "file_name", "line_no", "reason", "line")
