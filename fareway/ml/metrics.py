"""Hold-out metrics computed as aggregates, at full precision.

Regression metrics need one pass (count, squared error, label variance).
Classification metrics come from the confusion counts, a table of at most
classes x classes rows, so every class statistic is computed on that small
table rather than on the predictions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def regression_metrics(pred: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """One row: ``rows``, ``rmse`` and ``r2``.

    r2 = 1 - SSE / SST with SST about the mean label; null when every label is
    equal; rmse and r2 are null without rows.
    """
    err = F.col(label).cast("double") - F.col(prediction).cast("double")
    totals = pred.agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum(err * err).alias("_sse"),
        F.var_pop(F.col(label).cast("double")).alias("_var"),
    )
    sst = F.col("_var") * F.col("rows")
    return totals.select(
        "rows",
        F.sqrt(F.try_divide(F.col("_sse"), F.col("rows"))).alias("rmse"),
        (F.lit(1.0) - F.try_divide(F.col("_sse"), F.when(sst > 0, sst))).alias("r2"),
    )


def classification_metrics(pred: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """One row: accuracy and label-weighted F1, precision and recall.

    Per class c with n_c true rows, p_c predicted rows and t_c correct rows:
    precision t_c / p_c (0 when p_c is 0), recall t_c / n_c, F1 their
    harmonic mean (0 when both are 0). Weights are n_c / N over the classes
    that occur as labels, so weighted recall equals accuracy.
    """
    conf = pred.groupBy(F.col(label).cast("double").alias("l"), F.col(prediction).cast("double").alias("p")).agg(
        F.count(F.lit(1)).alias("c")
    )
    by_label = conf.groupBy("l").agg(
        F.sum("c").alias("n"), F.sum(F.when(F.col("l") == F.col("p"), F.col("c")).otherwise(0)).alias("t")
    )
    by_pred = conf.groupBy(F.col("p").alias("l")).agg(F.sum("c").alias("pc"))
    classes = by_label.join(by_pred, "l", "left").select(
        "n", "t", F.coalesce(F.col("pc"), F.lit(0)).alias("pc")
    )
    precision = F.coalesce(F.try_divide(F.col("t"), F.when(F.col("pc") > 0, F.col("pc"))), F.lit(0.0))
    recall = F.col("t") / F.col("n")
    f1 = F.coalesce(F.try_divide(2 * precision * recall, F.when(precision + recall > 0, precision + recall)), F.lit(0.0))
    per_class = classes.select("n", "t", precision.alias("prec"), recall.alias("rec"), f1.alias("f1"))
    total = F.sum("n")
    return per_class.agg(
        F.try_divide(F.sum("t"), total).alias("accuracy"),
        F.try_divide(F.sum(F.col("n") * F.col("f1")), total).alias("weighted_f1"),
        F.try_divide(F.sum(F.col("n") * F.col("prec")), total).alias("weighted_precision"),
        F.try_divide(F.sum(F.col("n") * F.col("rec")), total).alias("weighted_recall"),
    )
