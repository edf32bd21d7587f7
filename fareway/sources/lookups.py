"""Small literal lookup tables, typed and marked for broadcast.

The tariff card is fixed, so it can be built from literals when no
``rate_codes`` table is at hand. Literal tables are planned as a local
relation; ``broadcast`` makes joins against them map-side.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareway.schema import RATE_NAMES


def lookup(spark: SparkSession, rows: Sequence[tuple], schema: str) -> DataFrame:
    """A broadcast-marked table of literal ``rows`` with an explicit ``schema``."""
    return F.broadcast(spark.createDataFrame(list(rows), schema))


def rate_lookup(spark: SparkSession) -> DataFrame:
    """The tariff card: ``rate_code int, rate_name string``."""
    return lookup(spark, RATE_NAMES, "rate_code int, rate_name string")


def licence_list(spark: SparkSession, licences: Sequence[str]) -> DataFrame:
    """A one-column list of driver licences: ``hack_license string``."""
    return lookup(spark, [(x,) for x in licences], "hack_license string")
