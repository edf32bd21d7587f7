"""Repeatable train/hold-out split.

``randomSplit`` samples per partition, so the same seed gives different
sides when the data is laid out differently. Here each row's side comes
from a 64-bit hash of the seed and the row's values: the same input and seed
give the same sides on every run and layout, and the split is a narrow
projection with no shuffle. Identical rows land on the same side.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_BUCKETS = 1_000_000


def split_bucket(cols: Sequence[str], seed: int) -> Column:
    """A bucket in [0, 1e6) from the seed and the row's values."""
    return F.pmod(F.xxhash64(F.lit(seed), *[F.col(c) for c in cols]), F.lit(_BUCKETS))


def assign_side(
    df: DataFrame,
    weights: tuple[float, float] = (0.8, 0.2),
    seed: int = 42,
    key: Sequence[str] | None = None,
    name: str = "side",
) -> DataFrame:
    """Adds ``side``: ``'train'`` for about ``weights[0]`` of rows, else ``'test'``."""
    cols = list(key) if key else df.columns
    cut = int(round(_BUCKETS * weights[0] / (weights[0] + weights[1])))
    return df.withColumn(name, F.when(split_bucket(cols, seed) < cut, F.lit("train")).otherwise(F.lit("test")))


def split(
    df: DataFrame,
    weights: tuple[float, float] = (0.8, 0.2),
    seed: int = 42,
    key: Sequence[str] | None = None,
    method: str = "hash",
) -> tuple[DataFrame, DataFrame]:
    """The training and hold-out rows of ``df``.

    ``method="random"`` uses Spark's ``randomSplit`` instead, whose sides
    depend on how the rows are partitioned.
    """
    if method == "random":
        train, test = df.randomSplit(list(weights), seed)
        return train, test
    sided = assign_side(df, weights, seed, key, "_side")
    return (
        sided.where(F.col("_side") == "train").drop("_side"),
        sided.where(F.col("_side") == "test").drop("_side"),
    )


def side_counts(sided: DataFrame, name: str = "side") -> dict[str, int]:
    """Row counts per side, in one pass."""
    row = sided.agg(
        F.count_if(F.col(name) == "train").alias("train"), F.count_if(F.col(name) == "test").alias("test")
    ).first()
    return {"train": row["train"], "test": row["test"]}
