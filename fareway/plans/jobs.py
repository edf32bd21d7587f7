"""The batch report job.

Reads the trips once per answer with only the columns that answer needs
(Parquet column pruning makes each read a fraction of the table), profiles
the table, and writes the six answers as CSV folders with a header row,
each replacing what was there. Nothing is cached: caching the whole table
would hold every column in memory for plans that each need a few.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from fareway.operators.profile import numeric_summary, table_profile
from fareway.plans import questions
from fareway.schema import REPORT_OUTPUTS
from fareway.sources.csv import read_trips, write_csv
from fareway.sources.lookups import licence_list, rate_lookup

log = logging.getLogger(__name__)


def report_answers(trips: DataFrame, rates: DataFrame, excluded: DataFrame) -> dict[str, DataFrame]:
    """The six answers keyed by their output folder name."""
    answers = [
        questions.rush_hour_hotspots(trips),
        questions.vendor_averages(trips),
        questions.zero_trips_sample(trips),
        questions.distance_by_rate(trips, rates),
        questions.longest_trips_per_day(trips),
        questions.driver_moving_distance_sample(trips, excluded),
    ]
    return dict(zip(REPORT_OUTPUTS, answers))


def report_job(
    spark: SparkSession,
    trips: DataFrame,
    rates: DataFrame,
    excluded: DataFrame,
    out_dir: str,
    parallel: int = 3,
) -> DataFrame:
    """Profiles the trips, writes the six answers under ``out_dir``, returns a manifest.

    The answers are independent Spark jobs; up to ``parallel`` of them run at
    once, so small answers (top-100 lists, samples) do not leave the cluster
    idle while they finish. The manifest has one row per folder: ``output``
    and ``rows``, the number of rows written there.
    """
    for r in table_profile(trips).collect():
        log.info("column %d %s %s nullable=%s (rows %d, columns %d)", *r)
    for r in numeric_summary(trips).collect():
        log.info("summary %s: n=%s mean=%s stddev=%s min=%s max=%s", *r)

    def write_one(item: tuple[str, DataFrame]) -> tuple[str, int]:
        name, answer = item
        path = f"{out_dir.rstrip('/')}/{name}"
        written = Observation()
        counted = answer.observe(written, F.count(F.lit(1)).alias("rows"))
        # Keep blanks: vendor codes such as 'VTX ' are answers of their own.
        write_csv(counted, path, ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False)
        return name, written.get["rows"]

    answers = list(report_answers(trips, rates, excluded).items())
    with ThreadPoolExecutor(max_workers=max(1, parallel)) as pool:
        manifest = list(pool.map(write_one, answers))
    return spark.createDataFrame(manifest, "output string, rows bigint")


def report_from_csv(spark: SparkSession, path: str, out_dir: str, excluded: Sequence[str] = ()) -> DataFrame:
    """The report over trip CSV files, with the built-in tariff names and a list of licences to leave out."""
    return report_job(spark, read_trips(spark, path), rate_lookup(spark), licence_list(spark, excluded), out_dir)
