"""Forests grown from totals of the rows."""

import pytest
from pyspark.sql import functions as F

from fareway.ml import binned_forest, models


@pytest.fixture(scope="module")
def rows(spark):
    """Made-up rows: 6,000 with 97 and 5 feature values and a label that follows both."""
    x, y = F.col("id") * 37 % 97, F.col("id") % 5
    noise = F.pmod(F.xxhash64("id"), F.lit(20))
    return spark.range(6000).select(
        F.array(x.cast("double"), y.cast("double")).alias("features"),
        (x * 10 + y * y * 30 + noise).cast("int").alias("label"),
        (F.col("id") % 3).cast("int").alias("fold"),
    )


def test_three_times_the_rows_give_as_many_totals(rows):
    once, thrice = (
        binned_forest.bootstrap_totals(r, 4, 3, 5, seed=1).cache() for r in (rows, rows.unionAll(rows).unionAll(rows))
    )
    assert once.count() == thrice.count() == 4 * 32 * 5
    for totals, number in ((once, 6000), (thrice, 18000)):
        found = set()
        for tree in range(4):
            drawn = totals.groupBy("left_out").agg(F.sum(F.get("weights", F.lit(tree)))).collect()
            for left_out, weight in drawn:
                expected = number if left_out < 0 else number * 2 / 3
                assert abs(weight - expected) < 6 * expected**0.5
                found.add((left_out, weight))
        assert len(found) > 8  # every tree has a sample of its own


def test_weighted_rows_keep_number_sum_and_squares(rows):
    """With 5 and 32 values, cells hold several labels; the draws of the folds add up to those of all rows."""
    totals = binned_forest.bootstrap_totals(rows, 2, 3, 5, seed=1).cache()
    w, y = F.col("weight"), F.col("label")
    sums = {
        r["left_out"]: binned_forest.tree_rows(totals.where(F.col("left_out") == r["left_out"]), 1)
        .agg(F.sum(w), F.sum(w * y), F.sum(w * y * y)).first()
        for r in totals.select("left_out").distinct().collect()
    }
    for power in range(3):
        assert sum(sums[fold][power] for fold in range(3)) == pytest.approx(2 * sums[-1][power])


def test_forest_treats_rows_like_their_cells(rows):
    totals = binned_forest.bootstrap_totals(rows, 5, 3, 5, seed=1).where("left_out = -1")
    small, large = binned_forest.grow([models.forest_regressor(2, 4), models.forest_regressor(5, 4)], totals)
    assert (small.getNumTrees, large.getNumTrees) == (2, 5)
    assert [t.toDebugString.split("\n", 1)[1] for t in small.trees] == [t.toDebugString.split("\n", 1)[1] for t in large.trees[:2]]
    cells = rows.withColumn("cell", binned_forest.binned(binned_forest.bin_values(rows)))
    by_row = models.score(large, cells).withColumnRenamed("prediction", "by_row")
    by_cell = models.score(large, by_row.withColumn("features", F.col("cell")))
    assert by_cell.where("by_row != prediction").count() == 0
    mean = rows.agg(F.avg("label")).first()[0]
    error, deviation = by_row.agg(F.avg(F.abs(F.col("by_row") - F.col("label"))), F.avg(F.abs(F.col("label") - mean))).first()
    assert error < 0.5 * deviation
