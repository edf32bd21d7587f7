"""Command line: run a named analysis, the report job or the model job.

    python -m fareway list
    python -m fareway run NAME --tables DIR [--show N | --out DIR]
    python -m fareway report (--tables DIR | --csv PATH) --out DIR
    python -m fareway models (--tables DIR | --csv PATH)

The session comes from the environment (spark-submit or spark-defaults), so
the same command runs locally or on a cluster.
"""

from __future__ import annotations

import argparse
import inspect
import logging
import sys

from fareway import analyses
from fareway.plans import jobs, modelling
from fareway.sources import tables
from fareway.sources.csv import read_trips


def _named() -> dict:
    return {
        name: fn
        for name, fn in inspect.getmembers(analyses, inspect.isfunction)
        if fn.__module__ == analyses.__name__ and list(inspect.signature(fn).parameters) == ["spark", "tables_dir"]
    }


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="fareway", description="Trip-record analytics on Spark.")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the named analyses")
    run = sub.add_parser("run", help="run one named analysis")
    run.add_argument("name")
    run.add_argument("--tables", required=True, help="folder holding the Parquet tables")
    run.add_argument("--show", type=int, default=20, help="rows to print")
    run.add_argument("--out", help="write the result as Parquet here instead of printing")
    report = sub.add_parser("report", help="write the six report answers as CSV folders")
    report.add_argument("--out", required=True)
    report.add_argument("--exclude", nargs="*", default=[], help="with --csv: driver licences to leave out")
    models = sub.add_parser("models", help="fit and compare the duration and tariff models")
    for command in (report, models):
        source = command.add_mutually_exclusive_group(required=True)
        source.add_argument("--tables", help="folder holding the Parquet tables")
        source.add_argument("--csv", help="trip CSV file, or a folder of them; no other table is needed")
    args = parser.parse_args(argv)

    named = _named()
    if args.command == "list":
        for name, fn in sorted(named.items()):
            print(f"{name:36s} {(fn.__doc__ or '').strip().splitlines()[0] if fn.__doc__ else ''}")
        return 0

    from pyspark.sql import SparkSession

    logging.basicConfig(level=logging.INFO, format="%(levelname)s %(name)s: %(message)s")
    existing = SparkSession.getActiveSession()
    spark = existing or (
        SparkSession.builder.appName(f"fareway-{args.command}").config("spark.ui.enabled", "false").getOrCreate()
    )
    try:
        if args.command == "run":
            if args.name not in named:
                parser.error(f"unknown analysis {args.name!r}; see 'python -m fareway list'")
            df = named[args.name](spark, args.tables)
            if args.out:
                df.write.mode("overwrite").parquet(args.out)
            else:
                df.show(args.show, truncate=False)
        elif args.command == "report" and args.csv:
            jobs.report_from_csv(spark, args.csv, args.out, args.exclude).show(truncate=False)
        elif args.command == "report":
            manifest = jobs.report_job(
                spark,
                tables.trips(spark, args.tables),
                tables.rate_codes(spark, args.tables),
                tables.excluded_drivers(spark, args.tables),
                args.out,
            )
            manifest.show(truncate=False)
        elif args.command == "models":
            trips = read_trips(spark, args.csv) if args.csv else tables.trips(spark, args.tables)
            modelling.model_job(spark, trips).show(50, truncate=False)
    finally:
        if existing is None:
            spark.stop()
    return 0


if __name__ == "__main__":
    sys.exit(main())
