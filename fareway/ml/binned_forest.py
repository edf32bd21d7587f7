"""Random forests of regression trees, grown from a summary of the rows.

A tree sees no more of a row than the bin of each feature, and it judges a
split by the number, sum and sum of squares of the labels on either side. So
the rows are read once, to draw every tree's bootstrap sample row by row and
to total it per cell, a combination of bins. MLlib then grows each tree from
its totals, whose number doesn't grow with the rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark import SparkContext, StorageLevel
from pyspark.ml.regression import RandomForestRegressionModel, RandomForestRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fareway.ml.models import fit

BINS = 32

# Trees grown side by side; each is a row of short jobs.
TREES_AT_ONCE = 8

# Cells per partition of a tree's totals.
CELLS_PER_PARTITION = 100_000

_SAMPLES = "features array<double>, left_out int, weights array<double>, means array<double>, spreads array<double>"


def bin_values(rows: DataFrame, bins: int = BINS) -> list[list[float]]:
    """Per feature, ascending, at most ``bins`` values that stand for all others.

    They are all values of a feature that has so few, else values at even
    steps through the rows, to four digits. Counting rounded values keeps the
    table small, and gives the same values on any layout.
    """
    value = F.col("value")
    unit = F.pow(F.lit(10.0), F.floor(F.log10(F.abs(value))) - 3)
    rounded = F.coalesce(F.nanvl(F.round(value / unit) * unit, value), value)
    counts = rows.select(F.posexplode("features").alias("feature", "value")).groupBy("feature", rounded.alias("value")).count()
    found: dict[int, list[tuple[float, int]]] = {}
    for r in counts.orderBy("feature", "value").collect():
        found.setdefault(r["feature"], []).append((r["value"], r["count"]))
    chosen = []
    for _, pairs in sorted(found.items()):
        values, upto = np.array([v for v, _ in pairs]), np.cumsum([n for _, n in pairs])
        if len(values) > bins:
            steps = (np.arange(bins) + 0.5) / bins * upto[-1]
            values = np.unique(values[np.searchsorted(upto, steps)])
        chosen.append(values.tolist())
    return chosen


def binned(values: list[list[float]]) -> Column:
    """``features`` with each one replaced by the nearest of its values.

    The bounds lie half-way between values, where MLlib puts its thresholds,
    so a tree grown on binned features sends the row itself the same way.
    """

    def nearest(x: Column, of: list[float], low: int, high: int) -> Column:
        if low == high:
            return F.lit(of[low])
        middle = (low + high) // 2
        bound = (of[middle] + of[middle + 1]) / 2
        return F.when(x <= bound, nearest(x, of, low, middle)).otherwise(nearest(x, of, middle + 1, high))

    return F.array(*[nearest(F.get("features", F.lit(i)), of, 0, len(of) - 1) for i, of in enumerate(values)])


def bootstrap_totals(rows: DataFrame, trees: int, folds: int, partitions: int, seed: int) -> DataFrame:
    """Totals of ``trees`` bootstrap samples per cell, without each fold and without none.

    ``rows`` has ``features``, ``label`` and ``fold``. ``left_out`` is the fold
    whose rows are missing, -1 for none. The arrays have an entry per tree: how
    often rows of the cell were drawn, and the mean and standard deviation of
    the labels drawn. Every row is drawn a Poisson(1) number of times; n rows
    alike in cell, fold and label are drawn a Poisson(n) number of times
    together, which is the same.
    """
    values = bin_values(rows)
    alike = rows.groupBy(binned(values).alias("features"), "fold", F.col("label").cast("double").alias("label")).count()
    part = F.pmod(F.xxhash64("features"), F.lit(partitions)).cast("int")

    def draw(key: tuple, table: pa.Table) -> pa.Table:
        features = table["features"].combine_chunks().flatten().to_numpy().reshape(len(table), -1)
        fold, label, count = (table[c].to_numpy() for c in ("fold", "label", "count"))
        order = np.lexsort((label, fold, *features.T))
        features, fold, label, count = features[order], fold[order], label[order], count[order]
        starts = np.r_[True, (features[1:] != features[:-1]).any(axis=1)]
        place = (np.cumsum(starts) - 1) * folds + fold
        cells = features[starts]
        totals = np.empty((3, trees, len(cells), folds))
        rng = np.random.default_rng([seed, key[0].as_py()])
        for tree in range(trees):
            drawn = rng.poisson(count).astype(float)
            for power in range(3):
                totals[power, tree] = np.bincount(place, drawn * label**power, len(cells) * folds).reshape(-1, folds)
        out = []
        for left_out in range(-1, folds):
            kept = [f for f in range(folds) if f != left_out]
            weight, first, second = totals[..., kept].sum(axis=-1)
            mean = first / np.maximum(weight, 1)
            spread = np.sqrt(np.maximum(second / np.maximum(weight, 1) - mean**2, 0))
            lists = [pa.array(list(x)) for x in (cells, weight.T, mean.T, spread.T)]
            lists.insert(1, pa.array(np.full(len(cells), left_out, np.int32)))
            out.append(pa.table(lists, ["features", "left_out", "weights", "means", "spreads"]))
        return pa.concat_tables(out)

    return alike.groupBy(part.alias("part")).applyInArrow(draw, _SAMPLES)


def tree_rows(totals: DataFrame, tree: int) -> DataFrame:
    """Weighted rows with the totals of one tree's sample.

    Two rows a cell, one standard deviation below and above the mean, have the
    number, sum and sum of squares of all labels drawn there.
    """
    weight, mean, spread = (F.get(c, F.lit(tree)) for c in ("weights", "means", "spreads"))
    return totals.where(weight > 0).select(
        "features", F.explode(F.array(mean - spread, mean + spread)).alias("label"), (weight / 2).alias("weight")
    )


def grow(estimators: Sequence[RandomForestRegressor], totals: DataFrame) -> list[RandomForestRegressionModel]:
    """One forest per estimator, from the totals of one ``left_out``.

    A forest takes the first of the samples, one for each tree. So forests that
    differ only in their number of trees share trees, which are grown once.
    """
    cells = totals.count()
    totals = totals.coalesce(max(1, -(-cells // CELLS_PER_PARTITION))).persist(StorageLevel.MEMORY_AND_DISK)
    most: dict[int, RandomForestRegressor] = {}
    for e in estimators:
        if e.getNumTrees() > (most[e.getMaxDepth()].getNumTrees() if e.getMaxDepth() in most else 0):
            most[e.getMaxDepth()] = e

    def one(task: tuple[int, int]) -> RandomForestRegressionModel:
        depth, tree = task
        alone = most[depth].copy().setNumTrees(1).setBootstrap(False).setWeightCol("weight").setSeed(most[depth].getSeed() + tree)
        # MLlib looks for thresholds on maxBins² rows: here on all of them, which have few values.
        alone.setMaxBins(max(alone.getMaxBins(), isqrt(2 * cells) + 1))
        return fit(alone, tree_rows(totals, tree))

    tasks = [(depth, tree) for depth, e in most.items() for tree in range(e.getNumTrees())]
    try:
        with ThreadPoolExecutor(max_workers=TREES_AT_ONCE) as pool:
            grown = dict(zip(tasks, pool.map(one, tasks)))
    finally:
        totals.unpersist()
    return [_forest(e, [grown[e.getMaxDepth(), tree] for tree in range(e.getNumTrees())]) for e in estimators]


def _forest(estimator: RandomForestRegressor, single: list[RandomForestRegressionModel]) -> RandomForestRegressionModel:
    """The trees of forests of one tree, as one forest with the estimator's parameters."""
    gateway = SparkContext._active_spark_context._gateway
    regression = gateway.jvm.org.apache.spark.ml.regression
    trees = gateway.new_array(regression.DecisionTreeRegressionModel, len(single))
    for i, model in enumerate(single):
        trees[i] = model.trees[0]._java_obj
    forest = RandomForestRegressionModel(regression.RandomForestRegressionModel(trees, single[0].numFeatures))
    forest = estimator._copyValues(forest)
    forest._transfer_params_to_java()
    return forest
