"""Joins, grouped aggregates, per-group top-n, top-k and caps.

All operators are lazy DataFrame compositions; Catalyst chooses the physical
plan. Joins against lookup tables broadcast the lookup only after checking
its size; beyond the bound they fall back to a shuffled join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fareway.functions.numeric import round_half_up

# Lookup tables at or under this many rows are broadcast to every task.
BROADCAST_MAX_ROWS = 100_000


def is_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> bool:
    """Whether ``df`` holds at most ``max_rows`` rows; reads at most ``max_rows + 1``."""
    return df.limit(max_rows + 1).count() <= max_rows


def bounded_broadcast(small: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """``small`` marked for broadcast if it holds at most ``max_rows`` rows.

    The check reads at most ``max_rows + 1`` rows, so it stays cheap even when
    the side turns out large; a large side is returned unmarked and joins by
    shuffle.
    """
    return F.broadcast(small) if is_small(small, max_rows) else small


def enrich(df: DataFrame, dim: DataFrame, key: str, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Inner equi-join on ``key``: rows with a null or unknown key drop out."""
    return df.join(bounded_broadcast(dim, max_rows), key, "inner")


def exclude(df: DataFrame, keys: DataFrame, key: str, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Rows whose ``key`` equals no value of ``keys[key]``; null keys are kept.

    Comparison is exact (case and blanks matter). The key becomes the first
    column, as a ``USING`` join projects it.
    """
    listed = keys.select(key).where(F.col(key).isNotNull()).distinct()
    return df.join(bounded_broadcast(listed, max_rows), key, "left_anti")


def count_by(df: DataFrame, keys: Sequence[str], name: str = "count") -> DataFrame:
    """Row count per exact key tuple; null and NaN keys form their own groups."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def mean_by(df: DataFrame, key: str, means: dict[str, str], places: int | None = 2) -> DataFrame:
    """Per-key means of columns (``{output: column}``), rounded half up."""
    aggs = []
    for out, c in means.items():
        m = F.avg(c)
        aggs.append((round_half_up(m, places) if places is not None else m).alias(out))
    return df.groupBy(key).agg(*aggs)


def sum_by(df: DataFrame, key: str, col: str, out: str, places: int | None = 2) -> DataFrame:
    """Per-key sum of ``col``, rounded half up."""
    s = F.sum(col)
    return df.groupBy(key).agg((round_half_up(s, places) if places is not None else s).alias(out))


def top_n_per_group(df: DataFrame, partition: Sequence[Column], order: Sequence[Column], n: int, name: str = "rank") -> DataFrame:
    """Rows ranked at most ``n`` within each group, ties sharing a rank.

    The literal bound on ``rank`` lets Spark plan a partial
    ``WindowGroupLimit`` before the shuffle, so only the leading rows of each
    group per map task travel: a group as large as the whole table still
    shuffles a handful of rows.
    """
    w = Window.partitionBy(*partition).orderBy(*order)
    return df.withColumn(name, F.rank().over(w)).where(F.col(name) <= n)


def top_k(df: DataFrame, order: Sequence[Column], k: int) -> DataFrame:
    """The first ``k`` rows in ``order``; planned as ``TakeOrderedAndProject``."""
    return df.orderBy(*order).limit(k)


def cap(df: DataFrame, n: int) -> DataFrame:
    """At most ``n`` rows of ``df``, any of them (a sample file, not a ranking)."""
    return df.limit(n)
