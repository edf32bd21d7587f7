"""Cleaning rules for modelling, and an account of every row they remove.

The rules are named predicates applied in order. ``clean`` keeps rows that
pass all of them; ``funnel`` charges each removed row to the first rule it
fails, in a single pass over the input (one aggregate of ``count_if`` over
cumulative predicates). A rule that evaluates to null counts as failed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fareway.functions.predicates import all_positive, in_box, in_range, is_complete
from fareway.schema import TRIP_COLUMNS, TRIP_SCHEMA
from fareway.sqltext import BOX_SQL, CLEAN_SQL, COMPLETE_SQL, POSITIVE_SQL, RATE_SQL, TRIP_COLUMN_LIST


def trip_rules(columns: Sequence[str] = TRIP_COLUMNS) -> list[tuple[str, Column]]:
    """The four modelling rules, in the order they are applied."""
    return [
        ("incomplete", is_complete(TRIP_SCHEMA, list(columns))),
        ("not_positive", all_positive()),
        ("rate_out_of_range", in_range()),
        ("outside_box", in_box()),
    ]


def _passes(rule: Column) -> Column:
    return F.coalesce(rule, F.lit(False))


def clean(df: DataFrame, rules: list[tuple[str, Column]] | None = None) -> DataFrame:
    """Rows that pass every rule; columns and values unchanged.

    ``where`` drops rows whose condition is null, so the rules are combined
    as they are, and their plain comparisons reach the Parquet scan.
    """
    rules = rules if rules is not None else trip_rules()
    keep = None
    for _, rule in rules:
        keep = rule if keep is None else (keep & rule)
    return df.where(keep)


def pass_counts(rules: list[tuple[str, Column]] | None = None, prefix: str = "c") -> list[Column]:
    """Aggregates ``c0`` (rows) and ``c1``.. (rows passing rules 1..k cumulatively).

    Usable in any grouped, global or streaming aggregation; a rule that
    evaluates to null counts as failed.
    """
    rules = rules if rules is not None else trip_rules()
    counts = [F.count(F.lit(1)).alias(f"{prefix}0")]
    cumulative = None
    for i, (_, rule) in enumerate(rules, start=1):
        cumulative = _passes(rule) if cumulative is None else (cumulative & _passes(rule))
        counts.append(F.count_if(cumulative).alias(f"{prefix}{i}"))
    return counts


def funnel_steps(rules: list[tuple[str, Column]] | None = None, prefix: str = "c") -> Column:
    """The funnel rows (``step, rule, removed, remaining``) from :func:`pass_counts` columns, for ``inline``."""
    rules = rules if rules is not None else trip_rules()
    steps = [
        F.struct(
            F.lit(0).alias("step"),
            F.lit("input").alias("rule"),
            F.lit(0).cast("long").alias("removed"),
            F.col(f"{prefix}0").alias("remaining"),
        )
    ]
    for i, (name, _) in enumerate(rules, start=1):
        steps.append(
            F.struct(
                F.lit(i).alias("step"),
                F.lit(name).alias("rule"),
                (F.col(f"{prefix}{i - 1}") - F.col(f"{prefix}{i}")).alias("removed"),
                F.col(f"{prefix}{i}").alias("remaining"),
            )
        )
    return F.array(*steps)


def funnel(df: DataFrame, rules: list[tuple[str, Column]] | None = None) -> DataFrame:
    """Rows entering, rows each rule removes, and rows left after each rule.

    Returns ``step, rule, removed, remaining``: step 0 is the input, then one
    row per rule in order. One aggregate pass over ``df``.
    """
    return df.agg(*pass_counts(rules)).select(F.inline(funnel_steps(rules)))


# Expected-result SQL (DuckDB) for the single rules, the full cleaning and the funnel.

COMPLETE_TRIPS_SQL = f"SELECT {TRIP_COLUMN_LIST} FROM trips WHERE {COMPLETE_SQL}"
POSITIVE_TRIPS_SQL = f"SELECT {TRIP_COLUMN_LIST} FROM trips WHERE {POSITIVE_SQL}"
KNOWN_RATE_TRIPS_SQL = f"SELECT {TRIP_COLUMN_LIST} FROM trips WHERE {RATE_SQL}"
IN_BOX_TRIPS_SQL = f"SELECT {TRIP_COLUMN_LIST} FROM trips WHERE {BOX_SQL}"
CLEAN_TRIPS_SQL = f"SELECT {TRIP_COLUMN_LIST} FROM trips WHERE {CLEAN_SQL}"

CLEANING_FUNNEL_SQL = f"""
WITH f AS (
  SELECT coalesce({COMPLETE_SQL}, false) AS p1,
         coalesce({POSITIVE_SQL}, false) AS p2,
         coalesce({RATE_SQL}, false) AS p3,
         coalesce({BOX_SQL}, false) AS p4
  FROM trips),
c AS (
  SELECT count(*) AS c0, count_if(p1) AS c1, count_if(p1 AND p2) AS c2,
         count_if(p1 AND p2 AND p3) AS c3, count_if(p1 AND p2 AND p3 AND p4) AS c4
  FROM f)
SELECT 0 AS step, 'input' AS rule, 0 AS removed, c0 AS remaining FROM c
UNION ALL SELECT 1, 'incomplete', c0 - c1, c1 FROM c
UNION ALL SELECT 2, 'not_positive', c1 - c2, c2 FROM c
UNION ALL SELECT 3, 'rate_out_of_range', c2 - c3, c3 FROM c
UNION ALL SELECT 4, 'outside_box', c3 - c4, c4 FROM c
"""
