"""Strict parsers for text cells of the trip CSV format.

A cell that does not match its type's format gives null, never an error,
and the shape checks are explicit regular expressions so the rules do not
depend on Spark's lenient casts (which would trim blanks or accept ``1.5``
for an integer). Everything is a built-in expression.

Formats: integers are an optional sign and digits; doubles a decimal number
(optional sign, digits with an optional fraction) or ``NaN``; timestamps
``YYYY-MM-DD HH:MM:SS`` with a real date and time, read as UTC.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

INT_PATTERN = r"^[+-]?[0-9]+\z"
DOUBLE_PATTERN = r"^([+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)|NaN)\z"
TIMESTAMP_PATTERN = r"^([0-9]{4})-([0-9]{2})-([0-9]{2}) ([0-9]{2}):([0-9]{2}):([0-9]{2})\z"


def parse_int(cell: Column) -> Column:
    """An int, or null when the cell is not an in-range integer."""
    return F.when(cell.rlike(INT_PATTERN), cell.try_cast("int"))


def parse_double(cell: Column) -> Column:
    """A double, or null when the cell is not a decimal number or NaN."""
    return F.when(cell.rlike(DOUBLE_PATTERN), cell.try_cast("double"))


def parse_timestamp(cell: Column) -> Column:
    """A UTC timestamp, or null when the cell is not a real date and time.

    Once the pattern has matched, every part sits at a fixed position.
    """

    def part(pos: int, length: int) -> Column:
        return F.substring(cell, pos, length).try_cast("int")

    sec = part(18, 2)
    return F.when(
        cell.rlike(TIMESTAMP_PATTERN) & (sec < 60),
        F.try_make_timestamp(part(1, 4), part(6, 2), part(9, 2), part(12, 2), part(15, 2), sec, F.lit("UTC")),
    )


def parse_cell(cell: Column, data_type: T.DataType) -> Column:
    """``cell`` parsed as ``data_type``; strings are kept exactly."""
    if isinstance(data_type, T.IntegerType):
        return parse_int(cell)
    if isinstance(data_type, T.DoubleType):
        return parse_double(cell)
    if isinstance(data_type, T.TimestampType):
        return parse_timestamp(cell)
    if isinstance(data_type, T.StringType):
        return cell
    raise TypeError(f"no cell parser for {data_type.simpleString()}")
